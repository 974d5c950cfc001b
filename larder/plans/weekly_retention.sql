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
select signup_week, count(distinct user_id) as cohort_size,
    ((20000 * count(*) filter (where event_week_num = 0) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_0,
    ((20000 * count(*) filter (where event_week_num = 1) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_1,
    ((20000 * count(*) filter (where event_week_num = 2) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_2,
    ((20000 * count(*) filter (where event_week_num = 3) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_3,
    ((20000 * count(*) filter (where event_week_num = 4) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_4,
    ((20000 * count(*) filter (where event_week_num = 5) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_5,
    ((20000 * count(*) filter (where event_week_num = 6) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_6,
    ((20000 * count(*) filter (where event_week_num = 7) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_7,
    ((20000 * count(*) filter (where event_week_num = 8) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_8,
    ((20000 * count(*) filter (where event_week_num = 9) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_9,
    ((20000 * count(*) filter (where event_week_num = 10) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_10,
    ((20000 * count(*) filter (where event_week_num = 11) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_11,
    ((20000 * count(*) filter (where event_week_num = 12) + count(distinct user_id)) // (2 * count(distinct user_id))) / 100 as active_week_12
from cohorts group by signup_week
