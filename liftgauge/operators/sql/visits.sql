-- uses: timed_events
-- Every session with all of its measures.
select
    session_id, user_id, experiment_variant, start_ms,
    max(timestamp_ms) as end_ms,
    min(event_date) as start_date,
    max(event_date) as end_date,
    min(tenure_days) as start_tenure,
    max(tenure_days) > 0 as is_returning,
    count(*) as event_count,
    count(*) filter (event_type = 'view') as items_viewed,
    count(*) filter (event_type = 'addtocart') as carts,
    count(ttp) as purchases,
    bool_or(event_type = 'addtocart')::int as added_to_cart,
    bool_or(event_type = 'transaction')::int as converted,
    min(ttp) as first_purchase_seconds,
    sum(ttp) as ttp_total
from timed_events
group by all
