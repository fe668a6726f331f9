-- uses: event_facts
with ranked as (
    select
        experiment_variant = 'treatment' as treated, time_to_purchase_seconds as seconds,
        count(*) over (partition by time_to_purchase_seconds) as tied,
        rank() over (order by time_to_purchase_seconds) + (tied - 1) / 2 as mid_rank
    from event_facts
    where user_tenure_days > 0 and time_to_purchase_seconds is not null
)
select
    count(*) filter (not treated) as control_count,
    count(*) filter (treated) as treatment_count,
    median(seconds) filter (not treated) as control_median,
    median(seconds) filter (treated) as treatment_median,
    coalesce(sum(mid_rank) filter (not treated), 0) - control_count * (control_count + 1) / 2 as u_statistic,
    u_statistic / nullif(control_count * treatment_count, 0) as faster_probability,
    (u_statistic - control_count * treatment_count / 2) / nullif(sqrt(
        control_count * treatment_count / 12 * (count(*) + 1 - sum(tied ^ 2 - 1) / nullif(count(*) * (count(*) - 1), 0))
    ), 0) as z_stat
from ranked
