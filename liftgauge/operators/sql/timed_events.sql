-- Every distinct event with its arm, its session and the first-seen time of its user.
with events as (
    select distinct
        visitorid as user_id, timestamp_ms, event_type, itemid as item_id, transactionid as transaction_id
    from shop_actions
),
gaps as (
    select *, timestamp_ms - lag(timestamp_ms) over (partition by user_id order by timestamp_ms) as idle_ms
    from events
),
labelled as (
    select
        *,
        max(if(idle_ms is null or idle_ms > 1800000, timestamp_ms, null))
            over (partition by user_id order by timestamp_ms) as start_ms,
        min(timestamp_ms) over (partition by user_id) as first_seen_ms
    from gaps
)
select
    *,
    concat_ws('_', user_id, timestamp_ms, item_id, event_type) as event_id,
    concat_ws('_', user_id, start_ms) as session_id,
    if(regexp_matches(md5(user_id::varchar), '^[89a-f]'), 'treatment', 'control') as experiment_variant,
    epoch_ms(timestamp_ms)::date as event_date,
    epoch_ms(timestamp_ms)::date - epoch_ms(first_seen_ms)::date as tenure_days,
    if(event_type = 'transaction', (timestamp_ms - start_ms) / 1000, null) as ttp
from labelled
