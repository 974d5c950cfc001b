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
counts as (
    select event_day, recipe_id,
        count(*) filter (where event = 'view_recipe') as num_views,
        count(*) filter (where event = 'save_recipe') as num_saves,
        count(*) filter (where event = 'print_recipe') as num_prints,
        count(*) filter (where event = 'rate_recipe') as num_ratings,
        count(*) filter (where event = 'share_recipe') as num_shares
    from timed where recipe_id is not null
    group by event_day, recipe_id
)
select *,
    case when num_views > 0
         then cast((20000 * num_saves + num_views) // (2 * num_views) as double) / 10000 end as save_rate
from counts
