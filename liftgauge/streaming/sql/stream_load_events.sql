-- uses: item_categories
select
    concat_ws('_', visitorid, timestamp_ms, itemid, event_type) as event_id, visitorid as user_id, timestamp_ms,
    event_type, item_id, category_id, transactionid as transaction_id,
    regexp_matches(md5(visitorid::varchar), '^[89a-f]') as is_treatment, min(delivered_on) as first_delivered_on
from shop_actions join item_categories on item_id = itemid
group by all
