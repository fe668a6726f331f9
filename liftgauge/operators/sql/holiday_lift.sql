-- uses: returning_visits
with holidays as (select holiday_date, min(english_name) as holiday_name from holiday_calendar group by all)
select
    if(holiday_date is not null, 'holiday', if(isodow(start_date) > 5, 'weekend', 'weekday')) as day_kind,
    holiday_date::date as holiday_on, holiday_name,
    count(*) filter (experiment_variant = 'control') as control_sessions,
    count(*) filter (experiment_variant = 'treatment') as treatment_sessions,
    avg(converted) filter (experiment_variant = 'control') as control_cvr,
    avg(converted) filter (experiment_variant = 'treatment') as treatment_cvr,
    treatment_cvr - control_cvr as lift,
    lift * sqrt(control_sessions * treatment_sessions / count(*))
        / nullif(sqrt(avg(converted) * (1 - avg(converted))), 0) as z_stat,
    2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value
from returning_visits left join holidays on holiday_date = start_date::varchar
group by day_kind, holiday_on, holiday_name
