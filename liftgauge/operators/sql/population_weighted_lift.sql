-- uses: returning_visits
with cells as (
    select province, experiment_variant, population_weight, count(*) as n, avg(converted) as r
    from returning_visits join province_income using (province)
    where isfinite(population_weight) and population_weight > 0
    group by province, experiment_variant, population_weight
    qualify count(*) over (partition by province) = 2
),
weighted as (
    select *, population_weight / sum(population_weight) over (partition by experiment_variant) as w from cells
)
select
    count(distinct province) as provinces_used,
    sum(w * r) filter (experiment_variant = 'control') as control_cvr,
    sum(w * r) filter (experiment_variant = 'treatment') as treatment_cvr,
    treatment_cvr - control_cvr as lift,
    sqrt(sum(w * w * r * (1 - r) / n)) as std_error
from weighted
