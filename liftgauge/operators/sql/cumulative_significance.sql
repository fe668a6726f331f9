-- uses: returning_visits
select
    as_of_date,
    count(*) filter (experiment_variant = 'control') as control_sessions,
    count(*) filter (experiment_variant = 'treatment') as treatment_sessions,
    avg(converted) filter (experiment_variant = 'control') as control_cvr,
    avg(converted) filter (experiment_variant = 'treatment') as treatment_cvr,
    treatment_cvr - control_cvr as lift,
    lift * sqrt(control_sessions * treatment_sessions / count(*))
        / nullif(sqrt(avg(converted) * (1 - avg(converted))), 0) as z_stat,
    2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value
from (select distinct end_date as as_of_date from returning_visits)
join returning_visits on end_date <= as_of_date
group by as_of_date
