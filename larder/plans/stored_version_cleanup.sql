with usable as (
    select * from billing where updated_at is not null and billable_type is not null
),
months as (
    select distinct cast(date_trunc('month', updated_at) as date) as month from usable
    order by month desc
    limit 3
)
select m.month, count(distinct (u.billable_type, u.billable_id)) as num_billables, max(u.updated_at) as latest_update
from months m
join usable u on u.updated_at < m.month + interval 1 month
group by m.month
