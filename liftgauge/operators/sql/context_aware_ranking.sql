-- uses: trailing_purchases, item_categories
-- Scores every item in every province.
with scores as (select province, keyword, coalesce(max(trend_score), 50) as best_score from search_trends group by all),
scored as (
    select
        ranking_date, province, item_id, keyword, purchase_count,
        1 + (0.5 + (holiday_date is not null)::int + 0.5 * if(isnan(income_index), 0, coalesce(income_index, 0)))
            * coalesce(best_score, mean_score, 50) / 100 as boost,
        purchase_count * boost as score
    from trailing_purchases
    join item_categories using (item_id)
    join province_income on true
    left join scores using (province, keyword)
    left join (select keyword, floor(avg(best_score)) as mean_score from scores group by all) using (keyword)
    left join (select distinct holiday_date from holiday_calendar) on holiday_date = ranking_date::varchar
)
select
    ranking_date, province,
    (row_number() over (partition by ranking_date, province order by score desc, item_id))::int as item_rank,
    item_id, keyword, purchase_count, boost, score
from scored
qualify item_rank <= 10
