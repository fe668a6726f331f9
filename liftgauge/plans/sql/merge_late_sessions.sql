-- uses: visits
with earlier_events as (
    select *, timestamp_ms - lag(timestamp_ms) over (partition by visitorid order by timestamp_ms) as idle_ms
    from (
        select distinct * exclude (delivered_on)
        from shop_actions
        where delivered_on < (select max(delivered_on) from shop_actions)
    )
),
earlier as (
    select
        visitorid as user_id, start_ms, max(timestamp_ms) as end_ms, count(*) as event_count,
        bool_or(event_type = 'transaction')::int as converted
    from (
        select
            *,
            max(if(idle_ms is null or idle_ms > 1800000, timestamp_ms, null))
                over (partition by visitorid order by timestamp_ms) as start_ms
        from earlier_events
    )
    group by all
)
select
    concat_ws('_', user_id, start_ms) as session_id,
    case when earlier.end_ms is null then 'insert' when visits.end_ms is null then 'delete' else 'update' end
        as change_type,
    user_id, start_ms,
    coalesce(visits.end_ms, earlier.end_ms) as end_ms,
    coalesce(visits.event_count, earlier.event_count) as event_count,
    coalesce(visits.converted, earlier.converted) as converted
from visits full join earlier using (user_id, start_ms)
where visits.event_count is distinct from earlier.event_count
