-- uses: load_countries
with calls as (
    select
        'holidays_' || holiday_year as feed, fetched_at at time zone 'UTC' as called_at, reply_id,
        coalesce(json_type(body) = 'ARRAY' and list_has_all(['OBJECT'], json_type(body, '$[*]')), false) as is_good
    from (select *, if(http_status = 200 and json_valid(body_text), body_text, null)::json as body from holiday_replies)
    union all
    select 'countries', fetched_at, reply_id, origin = 'reply' from load_countries
    union all
    select 'trends', fetched_at at time zone 'UTC', 0,
        count(coalesce(fashion, elektronik, kosmetik, makanan, gadget)) > 0
    from trend_replies
    group by fetched_at
),
mondays as (
    select unnest(generate_series(date_trunc('week', min(called_at)), max(called_at), interval 7 day))::date
        as week_start
    from calls
),
weeks as (
    select
        feeds.feed, week_start, count(called_at) as total_calls, count(*) filter (is_good) as good_calls,
        case last(is_good order by called_at, reply_id) when true then 'ok' when false then 'fallback' else 'missed' end
            as status
    from (select distinct feed from calls) as feeds
    join mondays on true
    left join calls on calls.feed = feeds.feed and date_trunc('week', called_at) = week_start
    group by all
)
select
    *,
    (select max(called_at) from calls where feed = weeks.feed and is_good and called_at < week_start + 7)
        as last_good_at,
    (
        select count(*)::int from weeks as down
        where down.feed = weeks.feed and down.week_start <= weeks.week_start and not exists (
            from weeks as up
            where up.feed = weeks.feed and up.status = 'ok'
                and up.week_start between down.week_start and weeks.week_start
        )
    ) as weeks_down
from weeks
