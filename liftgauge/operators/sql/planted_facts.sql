-- uses: apply_known_effect, user_cohorts, item_categories
-- The facts that the report reads, once the known effect is planted.
select
    user_id, session_id, experiment_variant,
    (bool_or(event_type = 'transaction') over visit)::int as converted,
    if(event_type = 'transaction', timestamp_ms - min(timestamp_ms) over visit, null) / 1000
        as time_to_purchase_seconds,
    event_date - min(event_date) over (partition by user_id) as user_tenure_days,
    isodow(event_date) > 5 or if(is_tracked, holiday_date is not null, null) as context_active
from (select *, epoch_ms(timestamp_ms)::date as event_date from apply_known_effect)
join user_cohorts using (user_id)
join item_categories using (item_id)
left join (select distinct province, keyword, true as is_tracked from search_trends) using (province, keyword)
left join (select distinct holiday_date from holiday_calendar) on holiday_date = event_date::varchar
window visit as (partition by session_id)
