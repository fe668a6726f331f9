with loads as (
    select distinct
        concat_ws('_', visitorid, timestamp_ms, itemid, event_type) as event_id, visitorid as user_id, timestamp_ms,
        event_type, itemid as item_id, transactionid as transaction_id,
        if(delivered_on < max(delivered_on) over (), 1, 2) as load_no
    from shop_actions
)
select * from loads qualify load_no = min(load_no) over (partition by event_id)
