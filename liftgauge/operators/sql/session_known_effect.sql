-- uses: load_events, visits, user_draws
with eligible as (
    select *, start_ms + floor((timestamp_ms - start_ms) * 0.55::double)::bigint as moved_ms
    from load_events join visits using (session_id, user_id)
    where is_treatment and context_active
)
select
    event_id, transaction_id, 'moved' as change_type, session_id, user_id, item_id,
    eligible.timestamp_ms as source_timestamp_ms, moved_ms as timestamp_ms
from eligible
where event_type = 'transaction'
union all
select
    concat_ws('_', user_id, moved_ms, 'injected', item_id), planted_order_id, 'added', session_id, user_id, item_id,
    timestamp_ms, moved_ms
from eligible join user_draws using (user_id)
where event_type = 'addtocart' and converted = 0 and sample_bucket < 8
qualify row_number() over (partition by session_id order by timestamp_ms desc, event_id desc) = 1
