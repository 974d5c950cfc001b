with bounds as (
    select min(cast(timezone('UTC', created_at) as date)) as lo, max(cast(timezone('UTC', created_at) as date)) as hi from db_instances
),
days as (
    select cast(d as date) as day from bounds, generate_series(lo, hi, interval 1 day) t(d)
),
dbs as (
    select id, cast(timezone('UTC', created_at) as date) as c, cast(timezone('UTC', deleted_at) as date) as dl
    from db_instances where actor_id not in (select id from app_users where is_staff)
),
bills as (
    select billable_id as id, plan, updated_at, cast(timezone('UTC', updated_at) as date) as ud
    from billing where billable_type = 'Database' and updated_at is not null
),
in_force as (
    select days.day, dbs.id, dbs.c, dbs.dl, bills.plan,
        row_number() over (partition by days.day, dbs.id order by bills.updated_at desc, bills.plan asc nulls last) as r
    from days join dbs on dbs.c <= days.day
    join bills on bills.id = dbs.id and bills.ud <= days.day
)
select day, plan,
    count(*) filter (where not coalesce(dl <= day, false)) as total_non_deleted_databases,
    count(*) as total_databases
from in_force where r = 1
group by day, plan
