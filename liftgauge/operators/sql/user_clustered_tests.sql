-- uses: visits
with users as (
    select
        experiment_variant = 'treatment' as treated,
        unnest(['cvr', 'session_depth', 'browse_only_rate', 'cart_abandonment_rate']) as metric,
        unnest([sum(converted), sum(items_viewed), sum(1 - added_to_cart), sum(added_to_cart * (1 - converted))]) as y,
        unnest([count(*), count(*), count(*), sum(added_to_cart)]) as x
    from visits
    group by user_id, experiment_variant
),
arms as (
    select metric, treated, r, count(*) as k, k / nullif(k - 1, 0) * sum((y - r * x) ^ 2) / sum(x) ^ 2 as v
    from (
        select *, sum(y) over arm / sum(x) over arm as r
        from users
        where x > 0
        window arm as (partition by metric, treated)
    )
    group by metric, treated, r
)
select
    metric,
    coalesce(max(k) filter (not treated), 0) as control_users,
    coalesce(max(k) filter (treated), 0) as treatment_users,
    max(r) filter (not treated) as control_value,
    max(r) filter (treated) as treatment_value,
    treatment_value - control_value as difference,
    if(count(v) = 2, sqrt(sum(v)), null) as std_error,
    difference / nullif(std_error, 0) as z_stat,
    2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value
from unnest(['cvr', 'session_depth', 'browse_only_rate', 'cart_abandonment_rate']) as metrics(metric)
left join arms using (metric)
group by metric
