with active as (
    select distinct user_id, event_date from activity_rollup where event_date is not null
),
calendar as (
    select cast(d as date) as day
    from (select min(event_date) as lo, max(event_date) as hi from active) b,
        generate_series(b.lo, b.hi, interval 1 day) t(d)
)
select c.day, count(distinct a.user_id) as weekly_active_users
from calendar c left join active a on a.event_date between c.day - 6 and c.day
group by c.day
