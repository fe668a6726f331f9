with sightings as (
    select
        delivered_on, visitorid, count(*) as copies, delivered_on - epoch_ms(timestamp_ms)::date as delay,
        delivered_on = min(delivered_on) over (partition by timestamp_ms, visitorid, event_type, itemid, transactionid)
            as is_new,
        delivered_on = min(delivered_on) over (partition by visitorid) as is_new_user
    from shop_actions
    group by timestamp_ms, visitorid, event_type, itemid, transactionid, delivered_on
)
select
    delivered_on, sum(copies)::bigint as raw_rows, count(*) filter (is_new) as new_events,
    count(*) filter (not is_new) as resent_events, sum(copies - 1)::bigint as repeated_rows,
    count(*) filter (is_new and delay > 7) as late_events, (max(delay) filter (is_new))::int as max_delay_days,
    count(distinct visitorid) filter (is_new_user) as new_users
from sightings
group by delivered_on
