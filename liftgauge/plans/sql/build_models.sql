-- uses: user_cohorts, context_signals, event_facts, significance_report, guardrail_report, srm_check
select 'user_cohorts' as model_name, 'view' as kind, count(*) as row_count, 4 as column_count from user_cohorts
union all select 'context_signals', 'view', count(*), 10 from context_signals
union all select 'event_facts', 'table', count(*), 20 from event_facts
union all select 'significance_report', 'table', count(*), 19 from significance_report
union all select 'guardrail_report', 'table', count(*), 6 from guardrail_report
union all select 'srm_check', 'view', count(*), 5 from srm_check
