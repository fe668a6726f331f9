-- uses: timed_events
-- Scores every link and every item for every user.
with interactions as (
    select *
    from (select *, max(event_date) over () - event_date - 28 as age_days from timed_events)
    where age_days >= 0 and event_type in ('view', 'addtocart', 'transaction')
),
recent as (select distinct user_id, item_id, 1 as returned from interactions where age_days < 28),
votes as (
    select user_id, event_type, avg(coalesce(returned, 0)) as vote
    from (select distinct user_id, item_id, event_type from interactions where age_days >= 28)
    left join recent using (user_id, item_id)
    where user_id in (select user_id from recent)
    group by all
),
weights as (select event_type, round((sum(vote) + 1) / (count(*) + 2), 6) as weight from votes group by all),
affinities as (
    select user_id, item_id, round(1 - exp(-sum(coalesce(weight, 0.5) * 0.5 ^ (age_days / 42))), 9) as score
    from interactions left join weights using (event_type)
    group by all
),
audiences as (
    select
        item_id, count(*) as audience,
        round(sum(score) / (select count(distinct user_id) from affinities), 9) as mean_score
    from affinities
    group by item_id
),
steps as (
    select
        user_id, item_id,
        lead(item_id) over (partition by user_id, floor(timestamp_ms / 1800000) order by timestamp_ms, item_id)
            as next_id
    from interactions
),
links as (
    select item_id, next_id, count(distinct user_id) / (audience + 10) as share
    from steps join audiences using (item_id)
    where next_id <> item_id
    group by item_id, next_id, audience
),
reasons as (
    select user_id, item_id, score as strength from affinities
    union all
    select user_id, next_id, score * share from affinities join links using (item_id)
    union all
    select user_id, item_id, mean_score from (select distinct user_id from affinities), audiences
)
select
    user_id, (row_number() over (partition by user_id order by max(strength) desc, item_id))::int as item_rank,
    item_id, max(strength) as score
from reasons
group by user_id, item_id
qualify item_rank <= 10
