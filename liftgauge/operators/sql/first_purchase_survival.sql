-- uses: timed_events
with users as (
    select
        experiment_variant,
        min(event_date) filter (event_type = 'transaction') as bought_on,
        (coalesce(bought_on, any_value(last_date)) - min(event_date))::int as days
    from (select *, max(event_date) over () as last_date from timed_events)
    group by user_id, experiment_variant
),
risks as (
    select
        experiment_variant, tenure_days, count(*) as at_risk,
        count(*) filter (days = tenure_days and bought_on is not null) as buyers,
        count(*) filter (days = tenure_days and bought_on is null) as censored
    from (select distinct experiment_variant, days as tenure_days from users) join users using (experiment_variant)
    where days >= tenure_days
    group by experiment_variant, tenure_days
)
select *, product(1 - buyers / at_risk) over (partition by experiment_variant order by tenure_days) as not_yet_bought
from risks
