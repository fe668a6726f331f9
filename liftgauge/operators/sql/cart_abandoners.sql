-- uses: timed_events
select
    user_id, experiment_variant, count(*) as cart_events, count(distinct item_id) as cart_items,
    epoch_ms(max(timestamp_ms)) as last_cart_at, last(item_id order by timestamp_ms, event_id) as last_item_id
from timed_events
where event_type = 'addtocart' and user_id not in (select user_id from timed_events where event_type = 'transaction')
group by user_id, experiment_variant
