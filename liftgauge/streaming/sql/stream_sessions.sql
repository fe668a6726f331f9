-- uses: visits
select session_id, user_id, start_ms, end_ms, event_count, items_viewed, added_to_cart, converted from visits
