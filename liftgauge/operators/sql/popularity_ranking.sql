-- uses: trailing_purchases
select
    ranking_date,
    (row_number() over (partition by ranking_date order by purchase_count desc, item_id))::int as item_rank,
    item_id, purchase_count
from trailing_purchases
qualify item_rank <= 10
