select distinct id as user_id from app_users where is_staff
