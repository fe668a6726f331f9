-- uses: event_facts
with cells as (
    select experiment_variant = 'treatment' as treated, context_active, count(*) as n, avg(converted) as r
    from (
        select distinct session_id, experiment_variant, context_active, converted
        from event_facts
        where user_tenure_days > 0 and context_active is not null
    )
    group by all
)
select
    max(r) filter (treated and context_active) - max(r) filter (not treated and context_active) as context_lift,
    max(r) filter (treated and not context_active) - max(r) filter (not (treated or context_active)) as weekday_lift,
    context_lift - weekday_lift as lift_difference,
    if(count(*) = 4, sqrt(sum(r * (1 - r) / n)), null) as std_error,
    lift_difference / nullif(std_error, 0) as z_stat,
    2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value
from cells
