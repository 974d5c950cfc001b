select trim(lower(t.tag_property)) as tag,
    count(distinct s.customer_id) as num_customers, count(*) as num_answers
from customer_survey s join recipe_tags t on s.tag_id = t.tag_id
where s.is_active
group by 1
