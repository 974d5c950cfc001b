with places as (
    select distinct trim(lower(city_name), ' ') as city, trim(lower(state_abbr), ' ') as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
    where geo_location.lat is not null and geo_location.lon is not null
),
homes as (
    select distinct c.customer_id, p.lat, p.lon
    from customer_data c
    join customer_address a on a.customer_id = c.customer_id
    join places p on trim(lower(a.customer_city), ' ') = p.city and trim(lower(a.customer_state), ' ') = p.state
    where p.city <> '' and p.state <> ''
),
offers as (
    select city, state, lat, lon, false as supplier
    from places
    union all
    select p.city, p.state, p.lat, p.lon, true
    from supplier_info s
    join places p on trim(lower(s.supplier_city), ' ') = p.city and trim(lower(s.supplier_state), ' ') = p.state
    where p.city <> '' and p.state <> ''
),
miles as (
    select h.customer_id, o.supplier, o.city, o.state,
        min(2 * 6371008.8 / 1609 * asin(sqrt(least(1.0,
            pow(sin((radians(o.lat) - radians(h.lat)) / 2), 2)
            + cos(radians(h.lat)) * cos(radians(o.lat)) * pow(sin((radians(o.lon) - radians(h.lon)) / 2), 2))))) as miles
    from homes h
    cross join offers o
    group by all
),
present as (
    select customer_id, min(miles) as miles
    from miles
    where supplier
    group by customer_id
)
select m.city, m.state,
    count(*) filter (where p.miles - m.miles > 0.001) as num_customers,
    coalesce(sum(p.miles - m.miles) filter (where p.miles - m.miles > 0.001), 0) as miles_saved
from miles m
join present p on p.customer_id = m.customer_id
where not m.supplier
group by m.city, m.state
