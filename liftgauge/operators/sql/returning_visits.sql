-- uses: visits, user_cohorts
-- The sessions of enrolled users that reach past the user's first day.
select visits.*, province
from visits join user_cohorts using (user_id)
where is_returning
