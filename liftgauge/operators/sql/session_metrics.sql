-- uses: visits
select
    session_id, user_id, experiment_variant, epoch_ms(start_ms) as started_at,
    (end_ms - start_ms) / 1000 as duration_seconds,
    event_count, items_viewed, added_to_cart, converted, first_purchase_seconds
from visits
