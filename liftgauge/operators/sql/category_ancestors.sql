with recursive paths(category_id, ancestor_id, trail) as (
    select distinct categoryid, categoryid, [categoryid] from category_tree where categoryid is not null
    union
    select category_id, parentid, list_append(trail, parentid)
    from paths join category_tree on categoryid = ancestor_id
    where not list_contains(trail, parentid)
)
select
    category_id, ancestor_id, (min(len(trail)) - 1)::int as distance,
    not exists (from category_tree where categoryid = ancestor_id and parentid is not null) as is_root
from paths
group by category_id, ancestor_id
