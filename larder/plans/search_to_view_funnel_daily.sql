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
        count(*) filter (where event = 'search') as searches,
        count(*) filter (where event = 'view_recipe') as views
    from timed where session_id is not null group by event_day, session_id
)
select event_day, count(*) as sessions,
    count(*) filter (where searches > 0) as sessions_with_search,
    count(*) filter (where views > 0) as sessions_with_view,
    count(*) filter (where searches > 0 and views > 0) as sessions_with_both,
    case when count(*) filter (where searches > 0) > 0
         then (count(*) filter (where searches > 0 and views > 0)) / (count(*) filter (where searches > 0)) end
        as search_view_rate
from sessions group by event_day
