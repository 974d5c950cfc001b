with versions as (
    select billable_id, updated_at, min(plan) as plan
    from billing where billable_type = 'Database' and updated_at is not null
    group by 1, 2
),
steps as (
    select *, lag(plan) over w as from_plan, row_number() over w as n
    from versions window w as (partition by billable_id order by updated_at)
)
select cast(date_trunc('month', timezone('UTC', updated_at)) as date) as month,
    from_plan, plan as to_plan, count(distinct billable_id) as num_databases
from steps where n > 1 and plan is distinct from from_plan
group by 1, 2, 3
