select event_id, received_at, event_details,
    case when event_details is null then 'missing'
         when not json_valid(event_details) then 'invalid_json'
         when json_type(event_details) = 'OBJECT'
              and len(json_keys(event_details)) <> len(list_distinct(json_keys(event_details)))
             then 'invalid_json'
         else 'not_object' end as reason
from website_activity
where event_details is null or not json_valid(event_details)
   or json_type(event_details) <> 'OBJECT'
   or len(json_keys(event_details)) <> len(list_distinct(json_keys(event_details)))
