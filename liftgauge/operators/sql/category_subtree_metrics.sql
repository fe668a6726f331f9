-- uses: load_events, category_ancestors
select
    ancestor_id, is_treatment,
    count(*) filter (event_type = 'view') as view_count,
    count(*) filter (event_type = 'addtocart') as cart_count,
    count(*) filter (event_type = 'transaction') as purchase_count,
    count(distinct user_id) as total_users,
    count(distinct user_id) filter (event_type = 'transaction') as buying_users
from load_events join category_ancestors using (category_id)
group by all
