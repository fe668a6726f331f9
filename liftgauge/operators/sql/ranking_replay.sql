-- uses: timed_events, popularity_ranking
select
    experiment_variant, event_date, count(*) as purchase_count, count(item_rank) as hit_count,
    count(item_rank) / count(*) as hit_rate, avg(coalesce(1 / item_rank, 0)) as mean_reciprocal_rank
from timed_events
left join (select ranking_date as event_date, item_id, item_rank from popularity_ranking) using (event_date, item_id)
where event_type = 'transaction'
group by all
