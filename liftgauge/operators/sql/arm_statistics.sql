-- uses: event_facts
with segmented as (
    select *, unnest([
        'Overall',
        case context_active
            when true then 'Context Active (Holidays & Weekends)' when false then 'Non-Context Days (Weekdays)'
        end
    ]) as segment
    from event_facts
    where user_tenure_days > 0
)
select
    segment, experiment_variant,
    count(distinct user_id) as users,
    count(distinct session_id) as sessions,
    count(distinct session_id) filter (converted = 1) as converted,
    count(time_to_purchase_seconds) as count,
    avg(time_to_purchase_seconds) as mean,
    var_samp(time_to_purchase_seconds) as variance
from segmented
where segment is not null
group by segment, experiment_variant
