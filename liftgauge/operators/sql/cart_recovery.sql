-- uses: timed_events
select
    cart.user_id, cart.item_id, cart.timestamp_ms as cart_ms, cart.experiment_variant,
    min(bought.timestamp_ms) as purchase_ms,
    case arg_min(bought.session_id = cart.session_id, bought.timestamp_ms)
        when true then 'same_session' when false then 'later_session' else 'not_bought'
    end as outcome
from (from timed_events where event_type = 'addtocart') as cart
left join (from timed_events where event_type = 'transaction') as bought
    on bought.user_id = cart.user_id and bought.item_id = cart.item_id
    and bought.timestamp_ms between cart.timestamp_ms and cart.timestamp_ms + 604800000
group by all
