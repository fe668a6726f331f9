-- uses: load_events
with views as (
    select session_id, item_id, is_treatment, context_active, min(timestamp_ms) as view_ms
    from load_events
    where event_type = 'view'
    group by all
),
carts as (
    select views.*, min(timestamp_ms) filter (event_type = 'addtocart' and timestamp_ms >= view_ms) as cart_ms
    from views join load_events using (session_id, item_id)
    group by all
),
journeys as (
    select carts.*, min(timestamp_ms) filter (event_type = 'transaction' and timestamp_ms >= cart_ms) as purchase_ms
    from carts join load_events using (session_id, item_id)
    group by all
)
select
    is_treatment, context_active, count(*) as viewed, count(cart_ms) as carted, count(purchase_ms) as purchased,
    avg(cart_ms - view_ms) / 1000 as mean_view_to_cart_seconds,
    avg(purchase_ms - cart_ms) / 1000 as mean_cart_to_purchase_seconds
from journeys
group by all
