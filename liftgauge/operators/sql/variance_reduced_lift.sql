-- uses: visits
with users as (
    select
        experiment_variant = 'treatment' as treated,
        count(*) filter (is_earlier and converted = 1) as x,
        count(*) filter (not is_earlier and converted = 1) as y
    from (select *, start_date - min(start_date) over () < 28 as is_earlier from visits)
    group by user_id, experiment_variant
    having not bool_and(is_earlier)
),
methods as (
    select 'raw' as method, 0::double as theta, 0::double as mean_x
    union all
    select 'adjusted', coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0), avg(x) from users
)
select
    method, theta,
    count(*) filter (not treated) as control_users,
    count(*) filter (treated) as treatment_users,
    avg(v) filter (not treated) as control_mean,
    avg(v) filter (treated) as treatment_mean,
    treatment_mean - control_mean as difference,
    sqrt(var_samp(v) filter (not treated) / control_users + var_samp(v) filter (treated) / treatment_users) as std_error
from (select *, y - theta * (x - mean_x) as v from methods left join users on true)
group by method, theta
