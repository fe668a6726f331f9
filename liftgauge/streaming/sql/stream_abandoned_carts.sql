-- uses: cart_recovery
select user_id, item_id, cart_ms, experiment_variant
from cart_recovery
where purchase_ms is null or purchase_ms - cart_ms > 1800000
