with recursive people as (
    select customer_id, trim(lower(email), ' ') as email, trim(lower(first_name), ' ') as first_name,
        trim(lower(last_name), ' ') as last_name
    from customer_data
),
homes as (
    select distinct p.*, trim(lower(a.customer_city), ' ') as city, trim(lower(a.customer_state), ' ') as state
    from people p
    join customer_address a on a.customer_id = p.customer_id
),
links as (
    select a.customer_id as a, b.customer_id as b
    from people a
    join people b on a.email = b.email and a.email <> ''
    union
    select a.customer_id, b.customer_id
    from homes a
    join homes b on a.first_name = b.first_name and a.last_name = b.last_name and a.city = b.city
        and a.state = b.state
    where a.first_name <> '' and a.last_name <> '' and a.city <> '' and a.state <> ''
),
reached as (
    select customer_id, customer_id as other
    from customer_data
    union
    select r.customer_id, l.b
    from reached r
    join links l on l.a = r.other
)
select customer_id, min(other) as person_id, count(*) as num_records
from reached
group by customer_id
