-- uses: timed_events
select
    user_id, row_number() over timeline as event_no, event_id, transaction_id, timestamp_ms,
    timestamp_ms - lag(timestamp_ms) over timeline as gap_ms,
    dense_rank() over (partition by user_id order by start_ms) as session_no,
    row_number() over (partition by session_id order by timestamp_ms, event_id, transaction_id nulls first) as step_no
from timed_events
window timeline as (partition by user_id order by timestamp_ms, event_id, transaction_id nulls first)
