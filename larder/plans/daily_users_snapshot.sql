select current_date as day,
    count(distinct case when deleted_at is null and confirmed_at is not null then id end) as total_confirmed_users,
    count(distinct case when deleted_at is null then id end) as total_non_deleted_users,
    count(distinct id) as total_users
from app_users
where id not in (select id from app_users where is_staff)
group by 1
