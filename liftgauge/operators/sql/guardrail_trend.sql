-- uses: visits
select
    experiment_variant, as_of_date, count(*) as total_sessions, avg(items_viewed) as avg_session_depth,
    100 * avg(1 - added_to_cart) as browse_only_rate_pct,
    100 * avg(1 - converted) filter (carts > 0) as cart_abandonment_rate_pct
from (select distinct experiment_variant, start_date as as_of_date from visits) join visits using (experiment_variant)
where as_of_date - start_date between 0 and 6
group by all
