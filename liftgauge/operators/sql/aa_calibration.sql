-- uses: visits
with sides as (
    select
        split_no::int as split_no, converted,
        ['control', 'treatment'][(('0x' || md5('aa_' || user_id)[32 - split_no // 4])::int >> split_no % 4) % 2 + 1]
            as experiment_variant
    from range(128) as splits(split_no)
    left join (select user_id, converted from visits where is_returning and experiment_variant = 'control') on true
)
select
    split_no,
    count(*) filter (experiment_variant = 'control') as control_sessions,
    count(*) filter (experiment_variant = 'treatment') as treatment_sessions,
    avg(converted) filter (experiment_variant = 'control') as control_cvr,
    avg(converted) filter (experiment_variant = 'treatment') as treatment_cvr,
    treatment_cvr - control_cvr as lift,
    lift * sqrt(control_sessions * treatment_sessions / count(*))
        / nullif(sqrt(avg(converted) * (1 - avg(converted))), 0) as z_stat,
    2 / (1 + exp(1.5976 * abs(z_stat) * (1 + 0.04417 * z_stat ^ 2))) as p_value,
    coalesce(p_value < 0.025, false) as false_alarm
from sides
group by split_no
