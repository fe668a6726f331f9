-- uses: event_facts, item_categories
with banded as (
    select distinct
        session_id, experiment_variant, converted,
        unnest(['holiday', 'trend', 'income', 'keyword']) as signal_name,
        unnest([
            case is_holiday when 1 then 'yes' when 0 then 'no' else 'unknown' end,
            case trend_score_normalized >= 0.5 when true then 'high' when false then 'low' else 'unknown' end,
            case
                when income_index_normalized is null or isnan(income_index_normalized) then 'unknown'
                else if(income_index_normalized >= 0.75, 'high', 'low')
            end,
            keyword
        ]) as band
    from event_facts join item_categories using (item_id)
    where user_tenure_days > 0
)
select
    signal_name, band,
    count(*) filter (experiment_variant = 'control') as control_sessions,
    count(*) filter (experiment_variant = 'treatment') as treatment_sessions,
    avg(converted) filter (experiment_variant = 'control') as control_cvr,
    avg(converted) filter (experiment_variant = 'treatment') as treatment_cvr,
    treatment_cvr - control_cvr as lift,
    lift * sqrt(control_sessions * treatment_sessions / count(*))
        / nullif(sqrt(avg(converted) * (1 - avg(converted))), 0) as z_stat,
    2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value
from banded
group by signal_name, band
having count(distinct experiment_variant) = 2
