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
views as (
    select cast(event_day - cast(dayofweek(event_day) as integer) as date) as week_start, recipe_id, count(*) as num_views
    from timed where event = 'view_recipe' and recipe_id is not null group by 1, 2
),
ranked as (
    select *, row_number() over (partition by week_start order by num_views desc, recipe_id) as rank
    from views
)
select week_start, cast(rank as integer) as rank, recipe_id, num_views from ranked where rank <= 5
