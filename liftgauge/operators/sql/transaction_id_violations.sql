-- uses: timed_events
select user_id, timestamp_ms, event_type, item_id, transaction_id, 'missing_id' as violation
from timed_events
where event_type = 'transaction' and transaction_id is null
union all
select user_id, timestamp_ms, event_type, item_id, transaction_id, 'unexpected_id'
from timed_events
where event_type <> 'transaction' and transaction_id is not null
