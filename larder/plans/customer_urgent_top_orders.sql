with customers as (
    select distinct c_custkey as customer_key
    from customer where trim(lower(c_mktsegment)) = 'automobile'
),
urgent as (
    select o.o_custkey as customer_key, o.o_orderkey as order_key,
        cast(o.o_orderdate as date) as order_date,
        cast(o.o_totalprice as decimal(18,2)) as total_price
    from orders o join customers c on o.o_custkey = c.customer_key
    where trim(lower(o.o_orderpriority)) = '1-urgent'
),
ranked_orders as (
    select *, row_number() over (partition by customer_key order by total_price desc nulls last, order_key) as rn
    from urgent
),
summary as (
    select customer_key,
        cast(sum(total_price) as decimal(18,2)) as total_spent,
        string_agg(cast(order_key as varchar), ',' order by rn) as order_numbers,
        max(order_date) as last_order_date
    from ranked_orders where rn <= 3 group by customer_key
),
counts as (select customer_key, count(*) as num_urgent_orders from urgent group by customer_key)
select s.customer_key, c.num_urgent_orders, s.total_spent, s.order_numbers, s.last_order_date
from summary s join counts c on s.customer_key = c.customer_key
