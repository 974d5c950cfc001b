select current_date as day, b.plan, d.state,
    count(distinct case when d.deleted_at is null and d.state = 'ready' then d.id end) as total_active_databases
from db_instances d join billing b on d.id = b.billable_id
where d.actor_id not in (select id from app_users where is_staff) and b.billable_type = 'Database'
group by b.plan, d.state
