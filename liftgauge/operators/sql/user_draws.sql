-- Every user's sample bucket, and the order id that a planted purchase of theirs would get.
select user_id, (digest % 100::uhugeint)::int as sample_bucket, (digest % 1000000::uhugeint)::bigint as planted_order_id
from (
    select distinct
        visitorid as user_id,
        (('0x' || md5('cvr_' || visitorid)[:16])::ubigint::uhugeint << 64)
            + ('0x' || md5('cvr_' || visitorid)[17:])::ubigint::uhugeint as digest
    from shop_actions
)
