-- The category and keyword of every item.
with catalogue as (
    select coalesce(list(distinct categoryid order by categoryid), range(1, 100)) as ids
    from category_tree
    where categoryid is not null
),
hashed as (
    select distinct
        itemid as item_id,
        (('0x' || md5(itemid::varchar)[:16])::ubigint::uhugeint << 64)
            + ('0x' || md5(itemid::varchar)[17:])::ubigint::uhugeint as digest
    from shop_actions
)
select
    item_id,
    ids[(digest % len(ids)::uhugeint)::bigint + 1] as category_id,
    ['fashion', 'elektronik', 'kosmetik', 'makanan', 'gadget'][if(category_id % 5 < 0, 5, category_id % 5 + 1)]
        as keyword
from hashed, catalogue
