-- uses: timed_events, user_cohorts, popularity_ranking, context_aware_ranking
with purchases as (
    select
        province,
        (event_date, item_id) in (select (ranking_date, item_id) from popularity_ranking) as in_plain,
        (event_date, province, item_id) in (select (ranking_date, province, item_id) from context_aware_ranking)
            as in_boosted
    from timed_events join user_cohorts using (user_id)
    where event_type = 'transaction'
)
select
    province, count(*) as purchase_count,
    count(*) filter (in_plain) as popularity_hits, count(*) filter (in_boosted) as context_aware_hits,
    count(*) filter (in_boosted > in_plain) as gained_hits, count(*) filter (in_boosted < in_plain) as lost_hits,
    (gained_hits - lost_hits) / nullif(sqrt(gained_hits + lost_hits), 0) as z_stat
from purchases
group by province
