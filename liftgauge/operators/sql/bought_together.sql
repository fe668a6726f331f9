with lines as (
    select *, count(*) over (partition by itemid) as orders
    from (
        select distinct visitorid, transactionid, itemid
        from shop_actions
        where event_type = 'transaction' and transactionid is not null
    )
),
pairs as (
    select
        item.itemid as item_id, partner.itemid as partner_id, count(*) as pair_orders,
        item.orders as item_orders, partner.orders as partner_orders
    from lines as item join lines as partner using (visitorid, transactionid)
    where item.itemid <> partner.itemid
    group by all
)
select
    item_id, (row_number() over (partition by item_id order by pair_orders desc, partner_id))::int as partner_rank,
    partner_id, pair_orders, item_orders, partner_orders,
    pair_orders / item_orders as confidence,
    confidence * (select count(distinct (visitorid, transactionid)) from lines) / partner_orders as lift
from pairs
qualify partner_rank <= 10
