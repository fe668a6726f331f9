-- uses: user_cohorts, item_categories
with arrivals as (
    select visitorid as user_id, first(itemid order by timestamp_ms, itemid) as item_id from shop_actions group by all
),
traits as (
    select
        experiment_variant = 'treatment' as treated,
        unnest(['province', 'weekday', 'time_of_day', 'keyword']) as covariate,
        unnest([
            province, strftime(first_seen_at, '%a'),
            ['night', 'morning', 'afternoon', 'evening'][hour(first_seen_at) // 6 + 1], keyword
        ]) as trait
    from user_cohorts join arrivals using (user_id) join item_categories using (item_id)
),
shares as (
    select
        covariate, level,
        count(*) filter (trait = level and not treated) as control_users,
        count(*) filter (trait = level and treated) as treatment_users,
        avg((trait = level)::int) filter (not treated) as control_share,
        avg((trait = level)::int) filter (treated) as treatment_share,
        sqrt((var_pop((trait = level)::int) filter (not treated) + var_pop((trait = level)::int) filter (treated)) / 2)
            as deviation
    from (select distinct covariate, trait as level from traits) join traits using (covariate)
    group by covariate, level
)
select
    * exclude (deviation), (treatment_share - control_share) / nullif(deviation, 0) as standardized_difference,
    abs(treatment_share - control_share) > 0.1 * deviation as imbalanced
from shares
