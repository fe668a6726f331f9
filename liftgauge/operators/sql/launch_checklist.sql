-- uses: power_analysis, srm_check, significance_report, user_clustered_tests
with criteria as (
    select
        'validity' as kind, 'users' as criterion, total_observed::double as value, users_total::double as threshold,
        (total_observed > users_total) is true as passed
    from srm_check, power_analysis
    union all
    select 'validity', 'split', chi_squared_statistic, 3.841, srm_status like 'PASS%' from srm_check
    union all
    select 'primary', 'cvr', cvr_p_value, 0.025, (cvr_p_value < 0.025 and cvr_z_stat > 0) is true
    from significance_report where segment = 'Overall'
    union all
    select 'primary', 'ttp', ttp_p_value, 0.025, (ttp_p_value < 0.025 and ttp_t_stat > 0) is true
    from significance_report where segment = 'Overall'
    union all
    select
        'guardrail', metric, p_value, 0.025,
        (p_value < 0.025 and (z_stat < 0) = (metric = 'session_depth')) is not true
    from user_clustered_tests where metric <> 'cvr'
)
select
    *,
    exists (from criteria where kind = 'primary' and passed)
        and not exists (from criteria where kind <> 'primary' and not passed) as launch
from criteria
