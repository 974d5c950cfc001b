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
)
select customer_key, cast(rank as integer) as rank, part_key, quantity, extended_price
from ranked_lines where rank <= 3
