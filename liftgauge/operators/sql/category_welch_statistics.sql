-- uses: event_facts
-- Welch's test per category, up to the p-value, for which SQL has no function.
with arms as (
    select
        category_id, experiment_variant, count(*) as m, avg(time_to_purchase_seconds) as mean,
        var_samp(time_to_purchase_seconds) / count(*) as error
    from event_facts
    where user_tenure_days > 0 and time_to_purchase_seconds is not null
    group by all
    having count(*) >= 2
)
select
    category_id, c.m as control_count, t.m as treatment_count, c.mean - t.mean as reduction_seconds,
    reduction_seconds / nullif(sqrt(c.error + t.error), 0) as t_stat,
    (c.error + t.error) ^ 2 / nullif(c.error ^ 2 / (c.m - 1) + t.error ^ 2 / (t.m - 1), 0) as degrees_of_freedom
from arms as c join arms as t using (category_id)
where c.experiment_variant < t.experiment_variant
