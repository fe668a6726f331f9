with hours as (
    select unnest(generate_series(
        date_trunc('hour', epoch_ms(min(timestamp_ms))), epoch_ms(max(timestamp_ms)), interval 1 hour
    )) as hour_start
    from shop_actions
    where epoch_ms(timestamp_ms)::date
        between (select min(delivered_on) - 7 from shop_actions) and (select max(delivered_on) from shop_actions)
),
counts as (
    select hour_start, count(distinct visitorid) as visitors
    from hours left join shop_actions on hour_start = date_trunc('hour', epoch_ms(timestamp_ms))
    group by hour_start
)
select
    hour_start, visitors, avg(visitors) over earlier as expected_visitors,
    2 * (sqrt(visitors) - sqrt(expected_visitors)) / sqrt(1 + 1 / count(*) over earlier) as score,
    case when score < -5 then 'drop' when score > 5 then 'surge' end as finding
from counts
window earlier as (
    partition by isodow(hour_start), hour(hour_start) order by hour_start rows between 4 preceding and 1 preceding
)
union all
select date_trunc('hour', epoch_ms(timestamp_ms)) as stray_hour, count(distinct visitorid), null, null, null
from shop_actions
where stray_hour not in (from hours)
group by stray_hour
