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
per_session as (
    select event_day, session_id, count(*) as n
    from timed where session_id is not null
    group by event_day, session_id
),
per_day as (
    select event_day, count(*) as num_sessions, count(*) filter (where n = 1) as bounced_sessions
    from per_session group by event_day
)
select *,
    cast((20000 * bounced_sessions + num_sessions) // (2 * num_sessions) as double) / 10000 as bounce_rate
from per_day
