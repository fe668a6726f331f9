-- uses: visits
with users as (
    select user_id, events, count(*) over (order by events) as no_more_active, count(*) over () as everybody
    from (select user_id, sum(event_count)::bigint as events from visits group by user_id)
),
limits as (
    select kept_per_mille, min(events) as event_limit
    from users, unnest([990, 999, 1000]) as levels(kept_per_mille)
    where 1000 * no_more_active >= kept_per_mille * everybody
    group by kept_per_mille
)
select
    kept_per_mille, experiment_variant, event_limit, count(distinct user_id) as total_users,
    count(*) as total_sessions, avg(converted) as cvr, sum(ttp_total) / sum(purchases) as mean_ttp_seconds
from visits join users using (user_id) join limits on events <= event_limit
group by all
