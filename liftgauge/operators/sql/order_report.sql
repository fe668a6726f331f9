-- uses: timed_events
with orders as (
    select
        user_id, experiment_variant, epoch_ms(min(start_ms))::date as start_date,
        count(distinct item_id) as items, arg_min(ttp, timestamp_ms) as seconds
    from timed_events
    where event_type = 'transaction'
    group by user_id, experiment_variant, coalesce(transaction_id::varchar, session_id)
)
select
    experiment_variant, isodow(start_date) > 5 or holiday_date is not null as context_active,
    count(*) as order_count, count(distinct user_id) as buying_users, avg(items) as mean_basket_items,
    avg((items > 1)::int) as multi_item_share, avg(seconds) as mean_time_to_order_seconds
from orders left join (select distinct holiday_date from holiday_calendar) on holiday_date = start_date::varchar
group by all
