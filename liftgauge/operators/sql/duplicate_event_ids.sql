-- uses: timed_events
select
    event_id, user_id, count(*) as n_records,
    min(transaction_id) as min_transaction_id, max(transaction_id) as max_transaction_id
from timed_events
group by all
having count(*) > 1
