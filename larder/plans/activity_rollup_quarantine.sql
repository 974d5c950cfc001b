select a.user_id, a.event_date, a.created_at,
    case when a.event_date is null then 'missing_date'
         when a.created_at is null then 'missing_load_time'
         when u.id is null then 'unknown_user'
         else 'before_signup' end as reason
from activity_rollup a left join app_users u on a.user_id = u.id
where a.event_date is null or a.created_at is null or u.id is null
   or a.event_date < cast(timezone('UTC', u.created_at) as date)
