-- uses: timed_events
with recut as (
    select
        *,
        max(if(idle_ms is null or idle_ms > gap_minutes * 60000, timestamp_ms, null))
            over (partition by gap_minutes, user_id order by timestamp_ms) as cut_ms
    from timed_events, unnest([5, 15, 30, 60, 360]) as gaps(gap_minutes)
)
select
    gap_minutes, experiment_variant,
    count(distinct (user_id, cut_ms)) as total_sessions,
    count(distinct (user_id, cut_ms)) filter (event_type = 'transaction') as converted_sessions,
    converted_sessions / total_sessions as cvr,
    count(*) filter (event_type = 'view') / total_sessions as avg_session_depth,
    avg(timestamp_ms - cut_ms) filter (event_type = 'transaction') / 1000 as mean_ttp_seconds
from recut
group by gap_minutes, experiment_variant
