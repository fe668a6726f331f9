-- uses: user_cohorts, visits
with slices as (
    select experiment_variant, 'first_seen_date' as slice_name, first_seen_at::date::varchar as slice_value
    from user_cohorts
    union all
    select experiment_variant, 'province', province from user_cohorts
    union all
    select experiment_variant, 'returned', if(user_id in (select user_id from visits where is_returning), 'yes', 'no')
    from user_cohorts
)
select
    slice_name, slice_value,
    count(*) filter (experiment_variant = 'control') as observed_control,
    count(*) filter (experiment_variant = 'treatment') as observed_treatment,
    (observed_control - observed_treatment) ^ 2 / count(*) as chi_squared_statistic,
    chi_squared_statistic > 3.841 as mismatch
from slices
group by slice_name, slice_value
