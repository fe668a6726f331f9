-- uses: timed_events
select user_id, event_type, event_id, timestamp_ms, item_id, transaction_id
from timed_events
qualify row_number() over (
    partition by user_id, event_type order by timestamp_ms desc, event_id desc, transaction_id desc nulls last
) = 1
