-- uses: visits
select
    user_id, max(end_ms - start_ms) / 3600000 as longest_session_hours, max(event_count) as busiest_session_events,
    list_max(map_values(histogram(start_date)))::bigint as busiest_day_sessions,
    count(*) as total_sessions, sum(converted)::bigint as converted_sessions, sum(purchases)::bigint as purchase_count,
    sum(ttp_total) / sum(purchases) as mean_ttp_seconds, experiment_variant
from visits
group by user_id, experiment_variant
having longest_session_hours > 6 or busiest_session_events > 200 or busiest_day_sessions > 12
