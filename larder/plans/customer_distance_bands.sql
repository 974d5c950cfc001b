with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
),
cust as (
    select c.customer_id, c.first_name, c.last_name, c.email, g.lat, g.lon
    from customer_data c
    join customer_address a on c.customer_id = a.customer_id
    join g on trim(lower(a.customer_city)) = g.city and trim(lower(a.customer_state)) = g.state
    where g.city <> '' and g.state <> ''
),
sup as (
    select s.supplier_id, s.supplier_name, g.lat, g.lon
    from supplier_info s
    join g on trim(lower(s.supplier_city)) = g.city and trim(lower(s.supplier_state)) = g.state
    where g.city <> '' and g.state <> ''
),
pairs as (
    select cust.customer_id, cust.first_name, cust.last_name, cust.email,
        sup.supplier_id, sup.supplier_name,
        (2 * 6371008.8 * asin(sqrt((case when (pow(sin((radians(sup.lat) - radians(cust.lat)) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin((radians(sup.lon) - radians(cust.lon)) / 2), 2)) > 1 then 1.0 else (pow(sin((radians(sup.lat) - radians(cust.lat)) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin((radians(sup.lon) - radians(cust.lon)) / 2), 2)) end))) / 1609) as shipping_distance_miles
    from cust cross join sup
),
nearest as (
    select customer_id, first_name, last_name, email, supplier_id, supplier_name, shipping_distance_miles
    from pairs
    qualify rank() over (partition by customer_id order by shipping_distance_miles asc nulls last) = 1
),
per_customer as (
    select distinct customer_id, shipping_distance_miles
    from nearest where shipping_distance_miles is not null
)
select cast(case when shipping_distance_miles >= 500 then 500
            when shipping_distance_miles >= 250 then 250
            when shipping_distance_miles >= 100 then 100
            when shipping_distance_miles >= 50 then 50
            when shipping_distance_miles >= 25 then 25
            else 0 end as integer) as band_start_miles,
    count(*) as num_customers
from per_customer group by 1
