-- uses: event_facts, load_events
select
    experiment_variant, session_flag, context_active as event_flag, count(*) as event_count,
    count(distinct session_id) as session_count, count(time_to_purchase_seconds) as purchase_count,
    session_flag is not distinct from context_active as agrees
from event_facts join (select distinct session_id, context_active as session_flag from load_events) using (session_id)
group by experiment_variant, session_flag, context_active
