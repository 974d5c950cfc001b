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
lines as (
    select u.customer_key, l.l_partkey as part_key,
        cast(l.l_quantity as decimal(18,2)) as quantity,
        cast(l.l_extendedprice as decimal(18,2)) as extended_price
    from lineitem l join urgent u on l.l_orderkey = u.order_key
),
ranked_lines as (
    select *, row_number() over (partition by customer_key
        order by extended_price desc nulls last, part_key asc nulls last, quantity asc nulls last) as rank
    from lines
),
parts as (
    select customer_key,
        max(part_key) filter (where rank = 1) as part_1_key,
        max(quantity) filter (where rank = 1) as part_1_quantity,
        max(extended_price) filter (where rank = 1) as part_1_total_spent,
        max(part_key) filter (where rank = 2) as part_2_key,
        max(quantity) filter (where rank = 2) as part_2_quantity,
        max(extended_price) filter (where rank = 2) as part_2_total_spent,
        max(part_key) filter (where rank = 3) as part_3_key,
        max(quantity) filter (where rank = 3) as part_3_quantity,
        max(extended_price) filter (where rank = 3) as part_3_total_spent
    from ranked_lines where rank <= 3 group by customer_key
)
select s.customer_key, s.last_order_date, s.total_spent, s.order_numbers,
    p.part_1_key, p.part_1_quantity, p.part_1_total_spent,
    p.part_2_key, p.part_2_quantity, p.part_2_total_spent,
    p.part_3_key, p.part_3_quantity, p.part_3_total_spent
from summary s join parts p on s.customer_key = p.customer_key
order by s.last_order_date desc nulls last, s.customer_key
limit 100
