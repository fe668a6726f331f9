-- uses: load_events, user_draws
with users as (
    select
        user_id, min(timestamp_ms) as anchor_ms, bool_or(event_type = 'transaction') as bought,
        arg_max(is_treatment and context_active, timestamp_ms) as eligible
    from load_events
    group by user_id
),
candidates as (
    select *, anchor_ms + floor((timestamp_ms - anchor_ms) * 0.55::double)::bigint as moved_ms
    from load_events join users using (user_id)
)
select
    event_id, session_id, user_id, if(eligible and event_type = 'transaction', moved_ms, timestamp_ms) as timestamp_ms,
    event_type, item_id, category_id, transaction_id, is_treatment, context_active
from candidates
union all
select
    concat_ws('_', user_id, moved_ms, 'injected', item_id), session_id, user_id, moved_ms, 'transaction', item_id,
    category_id, planted_order_id, true, true
from candidates join user_draws using (user_id)
where eligible and not bought and event_type = 'addtocart' and sample_bucket < 8
qualify row_number() over (partition by user_id order by timestamp_ms desc, event_id desc) = 1
