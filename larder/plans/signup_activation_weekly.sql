with users as (
    select id, cast(timezone('UTC', created_at) as date) as signup_day, confirmed_at is not null as confirmed
    from app_users where not coalesce(is_staff, false)
),
owners as (
    select distinct actor_id as id from db_instances where actor_id is not null
),
active as (
    select distinct user_id as id from activity_rollup where user_id is not null and event_date is not null
),
per_week as (
    select cast(signup_day - cast(dayofweek(signup_day) as integer) as date) as signup_week,
        count(*) as signups,
        count(*) filter (where confirmed) as confirmed_users,
        count(*) filter (where id in (select id from owners)) as users_with_database,
        count(*) filter (where id in (select id from active)) as active_users
    from users group by 1
)
select *,
    cast((20000 * active_users + signups) // (2 * signups) as double) / 10000 as activation_rate
from per_week
