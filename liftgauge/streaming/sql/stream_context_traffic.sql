with events as (
    select distinct * exclude (delivered_on), epoch_ms(timestamp_ms) as event_time
    from shop_actions
    where delivered_on - epoch_ms(timestamp_ms)::date <= 14
)
select
    if(regexp_matches(md5(visitorid::varchar), '^[89a-f]'), 'treatment', 'control') as experiment_variant,
    date_trunc('hour', event_time) as hour_start,
    isodow(event_time) > 5 or holiday_date is not null as context_active,
    count(*) as event_count,
    count(*) filter (event_type = 'view') as view_count,
    count(*) filter (event_type = 'addtocart') as cart_count,
    count(*) filter (event_type = 'transaction') as purchase_count
from events left join (select distinct holiday_date from holiday_calendar) on holiday_date = event_time::date::varchar
group by all
