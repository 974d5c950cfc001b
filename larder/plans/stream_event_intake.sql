with judged as (
    select event_id, session_id, user_id, event_timestamp, received_at, cast(received_at as date) as received_day,
        case when json_valid(event_details) and json_type(event_details) = 'OBJECT'
                  and len(json_keys(event_details)) = len(list_distinct(json_keys(event_details)))
             then event_details end as obj
    from website_activity
),
firsts as (
    select cast(min(received_at) as date) as received_day
    from judged
    where obj is not null
    group by event_id, session_id, user_id, event_timestamp,
        json_extract_string(obj, '$.event'), json_extract_string(obj, '$.recipe_id')
)
select received_day, count(*) as rows_received, count(*) filter (where obj is null) as rows_quarantined,
    (select count(*) from firsts f where f.received_day = j.received_day) as new_events
from judged j
group by received_day
