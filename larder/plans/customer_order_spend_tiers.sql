with spend as (
    select o_custkey as customer_key, sum(cast(o_totalprice as decimal(18,2))) as spend
    from orders where o_custkey is not null group by o_custkey
),
customers as (
    select distinct c_custkey as customer_key, trim(lower(c_mktsegment)) as segment from customer
),
joined as (
    select c.segment, coalesce(s.spend, 0) as total
    from customers c left join spend s on c.customer_key = s.customer_key
)
select segment,
    cast(case when total >= 4000000 then 4000000 when total >= 2000000 then 2000000
              when total >= 1000000 then 1000000 when total >= 500000 then 500000 else 0 end as bigint)
        as tier_start,
    count(*) as num_customers, sum(total) as total_spend
from joined group by all
