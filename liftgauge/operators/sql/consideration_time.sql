-- uses: timed_events
with purchases as (
    select user_id, item_id, experiment_variant, min(timestamp_ms) as bought_ms
    from timed_events
    where event_type = 'transaction'
    group by all
),
waits as (
    select
        purchases.experiment_variant,
        max(bought_ms - timestamp_ms) filter (event_type = 'view' and timestamp_ms <= bought_ms) / 3600000 as hours
    from purchases join timed_events using (user_id, item_id)
    group by user_id, item_id, purchases.experiment_variant
)
select
    experiment_variant,
    case
        when hours <= 1 then 'within_an_hour' when hours <= 24 then 'within_a_day'
        when hours <= 168 then 'within_a_week' when hours > 168 then 'later' else 'without_a_view'
    end as decided,
    count(*) as first_purchases, avg(hours) as mean_hours,
    count(*) / sum(count(*)) over (partition by experiment_variant) as share
from waits
group by experiment_variant, decided
