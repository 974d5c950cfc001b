with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
)
select a.address_id, a.customer_id, g.city, g.state, g.lat, g.lon
from customer_address a
join g on trim(lower(a.customer_city)) = g.city and trim(lower(a.customer_state)) = g.state
where trim(lower(a.customer_city)) <> '' and trim(lower(a.customer_state)) <> ''
