-- uses: user_cohorts
with earlier as (
    select visitorid as user_id, epoch_ms(min(timestamp_ms)) as previous_first_seen_at
    from shop_actions
    where delivered_on < (select max(delivered_on) from shop_actions)
    group by visitorid
)
select
    *,
    case first_seen_at < previous_first_seen_at when true then 'update' when false then 'keep' else 'insert' end
        as change_type
from user_cohorts left join earlier using (user_id)
