with starts as (
    select billable_type, billable_id, updated_at as valid_from, min(plan) as plan
    from billing where updated_at is not null and billable_type is not null
    group by 1, 2, 3
),
history as (
    select billable_type, billable_id, plan, valid_from,
        lead(valid_from) over (partition by billable_type, billable_id order by valid_from) as valid_to
    from starts
)
select * from history
