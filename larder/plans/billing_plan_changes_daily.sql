with starts as (
    select billable_type, billable_id, updated_at as valid_from, min(plan) as plan
    from billing where updated_at is not null and billable_type is not null
    group by 1, 2, 3
),
history as (
    select billable_type, billable_id, plan, valid_from,
        lead(valid_from) over (partition by billable_type, billable_id order by valid_from) as valid_to
    from starts
),
seq as (
    select plan, valid_from,
        lag(plan) over (partition by billable_type, billable_id order by valid_from) as from_plan,
        row_number() over (partition by billable_type, billable_id order by valid_from) as n
    from history where billable_type = 'Database'
)
select cast(timezone('UTC', valid_from) as date) as day, from_plan, plan as to_plan, count(*) as num_changes
from seq where n > 1 and plan is distinct from from_plan
group by 1, 2, 3
