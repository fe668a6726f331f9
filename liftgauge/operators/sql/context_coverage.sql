-- uses: event_facts, item_categories
with sources as (
    select province, keyword, if(max(trend_score) is null, 'default', 'measured') as source
    from search_trends
    group by all
)
select
    province, keyword, count(*) as fact_rows,
    count(*) filter (is_holiday is null) as missing_context_rows,
    count(*) filter (context_active is null) as unsegmented_rows,
    count(*) filter (context_active is null and event_date::varchar in (select holiday_date from holiday_calendar))
        as lost_holiday_rows,
    coalesce(any_value(source), 'none') as score_source
from event_facts join item_categories using (item_id) left join sources using (province, keyword)
group by province, keyword
