-- uses: visits
select
    ceil(start_tenure / 7)::int as tenure_week,
    count(*) filter (experiment_variant = 'control') as control_sessions,
    count(*) filter (experiment_variant = 'treatment') as treatment_sessions,
    avg(converted) filter (experiment_variant = 'control') as control_cvr,
    avg(converted) filter (experiment_variant = 'treatment') as treatment_cvr,
    treatment_cvr - control_cvr as lift
from visits
group by tenure_week
