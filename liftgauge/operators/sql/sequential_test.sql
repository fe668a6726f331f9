-- uses: returning_visits
with users as (
    select as_of_date, experiment_variant, user_id, count(*) as sessions, sum(converted) as orders
    from (select distinct end_date as as_of_date from returning_visits)
    join returning_visits on end_date <= as_of_date
    group by all
),
arms as (
    select
        as_of_date, experiment_variant, cvr,
        if(count_if(orders > 0) >= 10, var_samp(orders - cvr * sessions) / count(*) / avg(sessions) ^ 2, null) as noise
    from (select *, sum(orders) over arm / sum(sessions) over arm as cvr from users
        window arm as (partition by as_of_date, experiment_variant))
    group by all
),
days as (
    select
        as_of_date,
        max(cvr) filter (experiment_variant = 'treatment') - max(cvr) filter (experiment_variant = 'control') as lift,
        if(count(noise) = 2, nullif(sum(noise), 0), null) as v,
        sqrt(v / (v + 0.0004)) * exp(0.0004 * lift ^ 2 / (2 * v * (v + 0.0004))) as likelihood_ratio,
        sqrt(v * (v + 0.0004) / 0.0004 * ln((v + 0.0004) / v / 0.025 ^ 2)) as margin
    from arms
    group by as_of_date
)
select
    as_of_date, lift, max(lift - margin) over so_far as lower_bound, min(lift + margin) over so_far as upper_bound,
    least(1, min(1 / likelihood_ratio) over so_far) as always_valid_p_value,
    coalesce(lower_bound > 0 or upper_bound < 0, false) as may_stop
from days
window so_far as (order by as_of_date)
