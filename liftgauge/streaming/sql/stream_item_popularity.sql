-- uses: timed_events
select item_id, as_of_date, count(*) as purchase_count, row_number() over (order by count(*) desc, item_id) as item_rank
from (select *, max(event_date) over () as as_of_date from timed_events)
where event_type = 'transaction' and as_of_date - event_date < 30
group by item_id, as_of_date
