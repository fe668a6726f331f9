-- uses: visits, user_cohorts
select
    experiment_variant, start_date as session_date, province, count(distinct user_id) as total_users,
    count(*) as total_sessions, sum(converted)::bigint as converted_sessions, avg(converted) as cvr,
    sum(purchases)::bigint as purchase_count, sum(ttp_total) / sum(purchases) as mean_ttp_seconds
from visits join user_cohorts using (user_id, experiment_variant)
group by experiment_variant, cube (start_date, province)
