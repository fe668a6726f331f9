-- uses: visits
select
    experiment_variant, start_date as session_date, count(*) as total_sessions,
    sum(converted)::bigint as converted_sessions, avg(converted) as cvr,
    sum(ttp_total) / sum(purchases) as mean_ttp_seconds
from visits
group by all
