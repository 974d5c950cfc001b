select customer_id, count(*) as food_pref_count,
    count(distinct tag_id) as num_distinct_tags
from customer_survey where is_active
group by customer_id
