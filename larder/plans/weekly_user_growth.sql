with active as (
    select distinct user_id, cast(event_date - cast(dayofweek(event_date) as integer) as date) as week
    from activity_rollup where event_date is not null and user_id is not null
),
weeks as (
    select cast(w as date) as week
    from (select min(week) as lo, max(week) as hi from active), generate_series(lo, hi, interval 7 day) t(w)
),
firsts as (select user_id, min(week) as first_week from active group by 1),
marked as (
    select a.week, a.week = f.first_week as is_new, p.user_id is not null as is_kept
    from active a join firsts f using (user_id)
    left join active p on p.user_id = a.user_id and p.week = a.week - 7
),
lost as (
    select cast(a.week + 7 as date) as week, count(*) as n
    from active a left join active b on b.user_id = a.user_id and b.week = a.week + 7
    where b.user_id is null group by 1
)
select weeks.week as week_start, count(m.week) as active_users,
    count(*) filter (where m.is_new) as new_users,
    count(*) filter (where m.is_kept) as kept_users,
    count(*) filter (where not m.is_new and not m.is_kept) as returned_users,
    coalesce(any_value(lost.n), 0) as lost_users
from weeks left join marked m using (week) left join lost using (week)
group by 1
