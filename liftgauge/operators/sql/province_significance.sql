-- uses: returning_visits
with tests as (
    select
        province,
        count(*) filter (experiment_variant = 'control') as control_sessions,
        count(*) filter (experiment_variant = 'treatment') as treatment_sessions,
        avg(converted) filter (experiment_variant = 'control') as control_cvr,
        avg(converted) filter (experiment_variant = 'treatment') as treatment_cvr,
        treatment_cvr - control_cvr as lift,
        lift * sqrt(control_sessions * treatment_sessions / count(*))
            / nullif(sqrt(avg(converted) * (1 - avg(converted))), 0) as z_stat,
        2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value
    from returning_visits
    group by province
    having count(distinct experiment_variant) = 2
),
scaled as (
    select p_value as x, p_value / cume_dist() over (order by p_value) as scaled_x from tests where p_value is not null
)
select *, coalesce(q_value < 0.025, false) as significant
from (select *, (select min(scaled_x) from scaled where x >= p_value) as q_value from tests)
