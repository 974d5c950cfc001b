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
sessions as (
    select event_day, session_id,
        cast(epoch(date_trunc('second', max(event_timestamp))) - epoch(date_trunc('second', min(event_timestamp))) as bigint) as len,
        nullif(count(*) filter (where event = 'search'), 0) as searches,
        nullif(count(*) filter (where event = 'view_recipe'), 0) as views
    from timed group by event_day, session_id
),
per_day as (
    select event_day, count(session_id) as num_unique_sessions,
        cast(sum(len) as bigint) as len_sum, count(*) as n_groups,
        avg(searches / views) as avg_search_to_recipe
    from sessions group by event_day
),
top as (
    select event_day, recipe_id
    from (select event_day, recipe_id, count(*) as n from timed where recipe_id is not null group by 1, 2)
    qualify row_number() over (partition by event_day order by n desc, recipe_id) = 1
)
select p.event_day, p.num_unique_sessions,
    ((200 * p.len_sum + p.n_groups) // (2 * p.n_groups)) / 100 as avg_session_length,
    p.avg_search_to_recipe, t.recipe_id as top_recipe_id
from per_day p join top t on p.event_day = t.event_day
