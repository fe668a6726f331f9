select *
from shop_actions
order by timestamp_ms, visitorid, itemid, event_type, transactionid nulls first, delivered_on
limit 250000
