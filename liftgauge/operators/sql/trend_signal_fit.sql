-- uses: point_in_time_trends
with market_weeks as (
    select
        keyword, avg(trend_score) filter (score_fetched_at is not null) as interest,
        count(*) / sum(count(*)) over (partition by province, week) as share
    from (select *, floor(epoch_ms(event_timestamp) / 604800000) as week from point_in_time_trends)
    group by province, week, keyword
)
select
    keyword, count(*) as observations, avg(interest) as mean_interest, avg(share) as mean_share,
    nullif(regr_slope(share, interest), 'nan') as share_per_point, nullif(corr(share, interest), 'nan') as correlation
from market_weeks
where interest is not null
group by keyword
