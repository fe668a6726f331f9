-- uses: timed_events
-- Each item's purchases in the 30 days before every date with an event.
select ranking_date, item_id, count(*) as purchase_count
from (select distinct event_date as ranking_date from timed_events)
join timed_events on event_date between ranking_date - 30 and ranking_date - 1
where event_type = 'transaction'
group by all
