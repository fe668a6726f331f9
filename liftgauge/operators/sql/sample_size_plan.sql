-- uses: visits, user_cohorts
with baselines as (
    select
        province, mde_basis_points, avg(converted) as baseline_cvr, count(distinct user_id) as observed_users,
        avg(converted) + mde_basis_points / 20000 as q
    from visits join user_cohorts using (user_id), unnest([50, 100, 200, 500]) as lifts(mde_basis_points)
    group by province, mde_basis_points
)
select
    province, mde_basis_points, baseline_cvr,
    if(q < 1, floor(2 * q * (1 - q) * (3.083023961 / (mde_basis_points / 10000)) ^ 2), null)::bigint as users_per_arm,
    2 * users_per_arm as users_total, observed_users, coalesce(observed_users > users_total, false) as ready
from baselines
