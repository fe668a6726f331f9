with ids as (select unnest(['visitor', 'item']) as id_kind, unnest([visitorid, itemid]) as id_value from shop_actions)
select id_kind, id_value, count(*) as approx_rows, total_rows
from ids, (select count(*) as total_rows from shop_actions)
group by all
having count(*) >= 0.002 * total_rows
