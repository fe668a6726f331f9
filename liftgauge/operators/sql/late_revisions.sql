with versions as (
    select *, true as is_final from shop_actions
    union all
    select *, false from shop_actions where delivered_on - epoch_ms(timestamp_ms)::date <= 7
),
gaps as (
    select *, timestamp_ms - lag(timestamp_ms) over (partition by is_final, visitorid order by timestamp_ms) as idle_ms
    from versions
),
sessions as (
    select is_final, visitorid, start_ms, bool_or(event_type = 'transaction')::int as converted
    from (
        select
            *,
            max(if(idle_ms is null or idle_ms > 1800000, timestamp_ms, null))
                over (partition by is_final, visitorid order by timestamp_ms) as start_ms
        from gaps
    )
    group by all
)
select
    if(regexp_matches(md5(visitorid::varchar), '^[89a-f]'), 'treatment', 'control') as experiment_variant,
    epoch_ms(start_ms)::date as session_date,
    count(*) filter (not is_final) as first_sessions, avg(converted) filter (not is_final) as first_cvr,
    count(*) filter (is_final) as final_sessions, avg(converted) filter (is_final) as final_cvr,
    final_cvr - first_cvr as cvr_revision
from sessions
group by experiment_variant, session_date
