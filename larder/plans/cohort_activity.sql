with params as (
    select max(event_date) as as_of from activity_rollup
),
bounds as (
    select cast(cast(as_of - interval 90 day as date) - cast(dayofweek(cast(as_of - interval 90 day as date)) as integer) as date) as start from params
),
u as (
    select id as user_id, cast(cast(timezone('UTC', created_at) as date) - cast(dayofweek(cast(timezone('UTC', created_at) as date)) as integer) as date) as signup_week
    from app_users, bounds where cast(timezone('UTC', created_at) as date) >= bounds.start
),
e as (
    select distinct user_id, cast(event_date - cast(dayofweek(event_date) as integer) as date) as event_week
    from activity_rollup, bounds where cast(timezone('UTC', created_at) as date) >= bounds.start
),
cohorts as (
    select distinct u.user_id, u.signup_week, e.event_week,
        cast(date_diff('day', u.signup_week, e.event_week) // 7 as integer) as event_week_num
    from u left join e on u.user_id = e.user_id
)
select * from cohorts
