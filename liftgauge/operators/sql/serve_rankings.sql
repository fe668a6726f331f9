-- uses: user_cohorts, popularity_ranking, context_aware_ranking
with plain as (
    select ranking_date as serve_date, list(item_id order by item_rank) as plain_ids
    from popularity_ranking
    group by all
),
boosted as (
    select ranking_date as serve_date, province, list(item_id order by item_rank) as boosted_ids
    from context_aware_ranking
    group by all
),
served as (
    select *, coalesce(if(experiment_variant = 'control', plain_ids, boosted_ids), []) as item_ids
    from (
        select distinct * exclude (delivered_on), visitorid as user_id, epoch_ms(timestamp_ms)::date as serve_date
        from shop_actions
    )
    join user_cohorts using (user_id)
    left join plain using (serve_date)
    left join boosted using (serve_date, province)
)
select
    user_id, serve_date, experiment_variant, province, item_ids, plain_ids is distinct from boosted_ids as lists_differ,
    count(*) filter (list_contains(item_ids, itemid) and event_type = 'view') as listed_views,
    count(*) filter (list_contains(item_ids, itemid) and event_type = 'addtocart') as listed_carts,
    count(*) filter (list_contains(item_ids, itemid) and event_type = 'transaction') as listed_purchases
from served
group by all
