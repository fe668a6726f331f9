-- uses: event_facts, significance_report
with keys as (
    select 'event_facts' as model_name, event_id as value, count(*) as copies from event_facts group by all
    union all
    select 'significance_report', segment, count(*) from significance_report group by all
)
select
    model_name, column_name, test_name, coalesce(sum(copies), 0)::bigint as rows_checked,
    case test_name
        when 'unique' then count(value) filter (copies > 1)
        else coalesce(sum(copies) filter (value is null), 0)::bigint
    end as failures,
    if(failures = 0, 'pass', 'fail') as status
from (
    values
        ('event_facts', 'event_id', 'unique'), ('event_facts', 'event_id', 'not_null'),
        ('significance_report', 'segment', 'unique'), ('significance_report', 'segment', 'not_null')
) as tests(model_name, column_name, test_name)
left join keys using (model_name)
group by model_name, column_name, test_name
