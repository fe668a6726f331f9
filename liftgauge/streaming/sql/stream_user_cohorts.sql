-- uses: user_cohorts, visits
select
    user_cohorts.*, epoch_ms(max(end_ms)) as last_seen_at, bool_or(is_returning) as is_returning,
    sum(purchases) > 0 as has_purchased
from user_cohorts join visits using (user_id)
group by all
