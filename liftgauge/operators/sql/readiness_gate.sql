-- uses: user_cohorts, power_analysis
with days as (
    select first_seen_at::date as enrol_date, count(*) as new_users from user_cohorts group by all
),
running as (
    select *, (sum(new_users) over (order by enrol_date))::bigint as total_users, 3.083023961::double as z from days
)
select
    enrol_date, new_users, total_users, users_total as required_users,
    coalesce(total_users > users_total, false) as ready,
    case when users_total is not null then
        z * (z * (1 - 2 * baseline_cvr) + sqrt(z * z + 4 * total_users * baseline_cvr * (1 - baseline_cvr)))
        / (total_users + z * z)
    end as detectable_lift
from running, power_analysis
