-- uses: timed_events
with weeks as (
    select
        *, date_trunc('week', epoch_ms(first_seen_ms))::date as cohort_week,
        ((event_date - cohort_week) // 7)::int as week_no
    from timed_events
),
cohorts as (select experiment_variant, cohort_week, count(distinct user_id) as cohort_users from weeks group by all)
select
    experiment_variant, cohort_week, week_no, cohort_users, count(distinct user_id) as active_users,
    count(distinct user_id) filter (event_type = 'transaction') as buying_users,
    active_users / cohort_users as retention
from weeks join cohorts using (experiment_variant, cohort_week)
group by experiment_variant, cohort_week, week_no, cohort_users
