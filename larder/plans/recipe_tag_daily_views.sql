with parsed as (
    select event_id, session_id, user_id, event_timestamp,
        case when json_valid(event_details) and json_type(event_details) = 'OBJECT'
                  and len(json_keys(event_details)) = len(list_distinct(json_keys(event_details)))
             then event_details end as obj
    from website_activity
),
events as (
    select distinct event_id, session_id, user_id, event_timestamp,
        json_extract_string(obj, '$.event') as event,
        json_extract_string(obj, '$.recipe_id') as recipe_id
    from parsed
),
timed as (
    select *, cast(timezone('UTC', event_timestamp) as date) as event_day
    from events where event_timestamp is not null
),
recipe_parsed as (
    select recipe_id, recipe_name,
        case when json_valid(tag_list) and json_type(tag_list) = 'ARRAY' then tag_list end as arr
    from recipe
),
recipe_elems as (
    select recipe_id, recipe_name, unnest(json_extract(arr, '$[*]')) as e
    from recipe_parsed where arr is not null
),
tag_index as (
    select recipe_id, recipe_name, trim(replace(json_extract_string(e, '$'), '"', '')) as recipe_tag
    from recipe_elems where json_type(e) = 'VARCHAR'
),
tags as (select distinct recipe_id, trim(lower(recipe_tag)) as tag from tag_index),
views as (
    select event_day, recipe_id, count(*) as n from timed
    where event = 'view_recipe' and recipe_id is not null group by 1, 2
)
select v.event_day, t.tag, sum(v.n)::bigint as num_views, count(*) as num_recipes
from views v join tags t on v.recipe_id = t.recipe_id
group by v.event_day, t.tag
