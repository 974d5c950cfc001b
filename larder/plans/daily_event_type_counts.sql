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
)
select event_day, event, count(*) as num_events,
    count(distinct session_id) as num_sessions, count(distinct user_id) as num_users
from timed group by event_day, event
