-- uses: event_facts, item_categories
with scores as (
    select geo_name, fetched_at at time zone 'UTC' as score_fetched_at, topic, score
    from trend_replies unpivot (score for topic in (fashion, elektronik, kosmetik, makanan, gadget))
)
select event_id, event_timestamp, province, keyword, coalesce(score, 50) as trend_score, score_fetched_at
from (from event_facts join item_categories using (item_id))
asof left join scores on province = geo_name and keyword = topic and event_timestamp >= score_fetched_at
