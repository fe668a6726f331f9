-- uses: user_draws
select shop_actions.*, sample_bucket
from shop_actions join user_draws on user_id = visitorid
where sample_bucket < 8
