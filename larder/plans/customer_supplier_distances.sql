with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
),
cust as (
    select a.address_id, a.customer_id, g.lat, g.lon
    from customer_address a
    join g on trim(lower(a.customer_city)) = g.city and trim(lower(a.customer_state)) = g.state
    where g.city <> '' and g.state <> ''
),
sup as (
    select s.supplier_id, s.supplier_name, g.lat, g.lon
    from supplier_info s
    join g on trim(lower(s.supplier_city)) = g.city and trim(lower(s.supplier_state)) = g.state
    where g.city <> '' and g.state <> ''
)
select cust.address_id, cust.customer_id, sup.supplier_id,
    (2 * 6371008.8 * asin(sqrt((case when (pow(sin((radians(sup.lat) - radians(cust.lat)) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin((radians(sup.lon) - radians(cust.lon)) / 2), 2)) > 1 then 1.0 else (pow(sin((radians(sup.lat) - radians(cust.lat)) / 2), 2) + cos(radians(cust.lat)) * cos(radians(sup.lat)) * pow(sin((radians(sup.lon) - radians(cust.lon)) / 2), 2)) end))) / 1609) as distance_miles
from cust cross join sup
