-- uses: significance_report, guardrail_report, srm_check
-- Every number of the three readouts as a row: one side of readout_changes.
select 'significance_report' as model_name, *
from (select segment as row_key, columns(* exclude (segment))::double from significance_report)
    unpivot include nulls (value for metric in (columns(* exclude (row_key))))
union all
select 'guardrail_report', *
from (
    select experiment_variant || '/' || user_segment as row_key,
        columns(* exclude (experiment_variant, user_segment))::double
    from guardrail_report
) unpivot include nulls (value for metric in (columns(* exclude (row_key))))
union all
select 'srm_check', *
from (select 'all' as row_key, columns(* exclude (srm_status))::double from srm_check)
    unpivot include nulls (value for metric in (columns(* exclude (row_key))))
