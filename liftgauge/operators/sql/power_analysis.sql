-- uses: visits
select
    count(*) as total_sessions,
    count(*) filter (converted = 1) as converted_sessions,
    coalesce(avg(converted), 0.025) as baseline_cvr,
    baseline_cvr + 0.02 as target_cvr,
    case when baseline_cvr + 0.01 < 1 then 0.02 / sqrt((baseline_cvr + 0.01) * (0.99 - baseline_cvr)) end
        as effect_size,
    floor(2 * (3.083023961 / effect_size) ^ 2)::bigint as users_per_arm,
    2 * users_per_arm as users_total
from visits
