with bounds as (
    select min(cast(timezone('UTC', created_at) as date)) as lo, max(cast(timezone('UTC', created_at) as date)) as hi from app_users
),
days as (
    select cast(d as date) as day from bounds, generate_series(lo, hi, interval 1 day) t(d)
),
u as (
    select id, cast(timezone('UTC', created_at) as date) as c, cast(timezone('UTC', deleted_at) as date) as dl, cast(timezone('UTC', confirmed_at) as date) as cf
    from app_users where id not in (select id from app_users where is_staff)
)
select days.day,
    count(distinct case when u.c <= days.day and not coalesce(u.dl <= days.day, false)
                         and coalesce(u.cf <= days.day, false) then u.id end) as total_confirmed_users,
    count(distinct case when u.c <= days.day and not coalesce(u.dl <= days.day, false) then u.id end)
        as total_non_deleted_users,
    count(distinct case when u.c <= days.day then u.id end) as total_users
from days cross join u
group by days.day
