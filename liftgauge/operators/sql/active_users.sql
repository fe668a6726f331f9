-- uses: timed_events
-- The exact counts that the sketches estimate.
with days as (select distinct experiment_variant, user_id, event_date from timed_events)
select experiment_variant, as_of_date, window_days, count(distinct user_id) as users
from (select distinct experiment_variant, event_date as as_of_date from days)
join days using (experiment_variant), unnest([1, 7, 30]) as windows(window_days)
where as_of_date - event_date between 0 and window_days - 1
group by all
