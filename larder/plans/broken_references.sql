select 'customer_address' as table_name, 'customer_id' as column_name, count(*) as num_rows,
    count(*) filter (where customer_id not in (select customer_id from customer_data)) as num_broken,
    count(distinct customer_id) filter (where customer_id not in (select customer_id from customer_data)) as num_missing_keys
from customer_address where customer_id is not null
union all
select 'customer_survey' as table_name, 'customer_id' as column_name, count(*) as num_rows,
    count(*) filter (where customer_id not in (select customer_id from customer_data)) as num_broken,
    count(distinct customer_id) filter (where customer_id not in (select customer_id from customer_data)) as num_missing_keys
from customer_survey where customer_id is not null
union all
select 'customer_survey' as table_name, 'tag_id' as column_name, count(*) as num_rows,
    count(*) filter (where tag_id not in (select tag_id from recipe_tags)) as num_broken,
    count(distinct tag_id) filter (where tag_id not in (select tag_id from recipe_tags)) as num_missing_keys
from customer_survey where tag_id is not null
union all
select 'page_views' as table_name, 'user_id' as column_name, count(*) as num_rows,
    count(*) filter (where user_id not in (select cast(customer_id as varchar) from customer_data)) as num_broken,
    count(distinct user_id) filter (where user_id not in (select cast(customer_id as varchar) from customer_data)) as num_missing_keys
from page_views where user_id is not null
union all
select 'page_views' as table_name, 'recipe_id' as column_name, count(*) as num_rows,
    count(*) filter (where recipe_id not in (select recipe_id from recipe)) as num_broken,
    count(distinct recipe_id) filter (where recipe_id not in (select recipe_id from recipe)) as num_missing_keys
from page_views where recipe_id is not null
union all
select 'website_activity' as table_name, 'user_id' as column_name, count(*) as num_rows,
    count(*) filter (where user_id not in (select cast(customer_id as varchar) from customer_data)) as num_broken,
    count(distinct user_id) filter (where user_id not in (select cast(customer_id as varchar) from customer_data)) as num_missing_keys
from website_activity where user_id is not null
union all
select 'db_instances' as table_name, 'actor_id' as column_name, count(*) as num_rows,
    count(*) filter (where actor_id not in (select id from app_users)) as num_broken,
    count(distinct actor_id) filter (where actor_id not in (select id from app_users)) as num_missing_keys
from db_instances where actor_id is not null
union all
select 'activity_rollup' as table_name, 'user_id' as column_name, count(*) as num_rows,
    count(*) filter (where user_id not in (select id from app_users)) as num_broken,
    count(distinct user_id) filter (where user_id not in (select id from app_users)) as num_missing_keys
from activity_rollup where user_id is not null
union all
select 'billing' as table_name, 'billable_id' as column_name, count(*) as num_rows,
    count(*) filter (where billable_id not in (select id from db_instances)) as num_broken,
    count(distinct billable_id) filter (where billable_id not in (select id from db_instances)) as num_missing_keys
from billing where billable_id is not null and billable_type = 'Database'
