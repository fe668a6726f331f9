-- uses: timed_events, popularity_ranking, item_recommender
with interactions as (
    select user_id, item_id, event_date, ranking_date
    from (select *, max(event_date) over () - 27 as ranking_date from timed_events)
    where event_type in ('view', 'addtocart', 'transaction')
    qualify event_date >= ranking_date and min(event_date) over (partition by user_id) < ranking_date
)
select
    list_length::int as list_length, count(distinct user_id) as total_users,
    count(distinct user_id) filter (personal.item_rank <= list_length) / total_users as personal_hit_rate,
    count(distinct user_id) filter (popular.item_rank <= list_length) / total_users as popularity_hit_rate
from interactions
left join item_recommender as personal using (user_id, item_id)
left join popularity_ranking as popular using (ranking_date, item_id), range(1, 11) as lengths(list_length)
group by list_length
