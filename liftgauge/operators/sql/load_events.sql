-- uses: timed_events, item_categories
select
    event_id, session_id, user_id, timestamp_ms, event_type, item_id, category_id, transaction_id,
    experiment_variant = 'treatment' as is_treatment,
    isodow(epoch_ms(start_ms)) > 5
        or exists (from holiday_calendar where holiday_date = epoch_ms(start_ms)::date::varchar) as context_active
from timed_events join item_categories using (item_id)
