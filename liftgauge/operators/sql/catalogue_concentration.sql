-- uses: timed_events
with items as (
    select
        experiment_variant, event_type,
        count(distinct user_id) / sum(count(distinct user_id)) over (partition by experiment_variant, event_type)
            as share,
        row_number() over (partition by experiment_variant, event_type order by count(distinct user_id)) as position,
        count(*) over (partition by experiment_variant, event_type) as n
    from timed_events
    where event_type in ('view', 'addtocart', 'transaction')
    group by experiment_variant, event_type, item_id
)
select
    experiment_variant, event_type, count(*) as distinct_items, 1 / sum(share * share) as effective_items,
    max(share) as top_item_share, sum((2 * position - n - 1) * share / n) as gini
from items
group by all
