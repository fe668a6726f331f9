-- uses: user_cohorts
with enrolments as (
    select experiment_variant, min(delivered_on) as enrolled_on
    from user_cohorts join shop_actions on visitorid = user_id
    group by user_id, experiment_variant
),
counts as (
    select
        delivered_on,
        count(*) filter (experiment_variant = 'control') as observed_control,
        count(*) filter (experiment_variant = 'treatment') as observed_treatment,
        nullif(count(enrolled_on), 0) as total_observed,
        coalesce((observed_control - observed_treatment) ^ 2 / total_observed, 0) as chi
    from (select distinct delivered_on from shop_actions) left join enrolments on enrolled_on <= delivered_on
    group by delivered_on
)
select
    * exclude (chi), round(chi::decimal(30, 12), 4)::double as chi_squared_statistic,
    if(chi > 3.841, 'WARNING: SRM DETECTED (Imbalanced split)', 'PASS: Randomization healthy') as srm_status
from counts
