with replies as (
    select
        reply_id, fetched_at,
        case when http_status = 200 and json_valid(body_text) then json_extract(body_text, '$[0]') end as item,
        case when json_type(item) = 'OBJECT' then item end as country
    from country_replies
)
select
    reply_id,
    coalesce(country ->> '$.name.common', 'unknown') as country_name,
    coalesce(country ->> '$.name.official', 'unknown') as official_name,
    coalesce(country ->> '$.capital[0]', 'unknown') as capital,
    coalesce(country ->> '$.region', 'unknown') as region,
    coalesce(country ->> '$.subregion', 'unknown') as subregion,
    (country ->> '$.population')::bigint as population,
    (country ->> '$.area')::double as area,
    coalesce(array_to_string(country ->> '$.languages.*', ', '), '') as languages,
    (country ->> '$.latlng[0]')::double as latitude,
    (country ->> '$.latlng[1]')::double as longitude,
    fetched_at at time zone 'UTC' as fetched_at,
    if(country is null, 'fallback', 'reply') as origin
from replies
