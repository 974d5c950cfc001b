with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
)
select a.address_id, a.customer_id, a.customer_city, a.customer_state,
    case when trim(lower(a.customer_city)) is null or trim(lower(a.customer_state)) is null
              or trim(lower(a.customer_city)) = '' or trim(lower(a.customer_state)) = ''
         then 'missing_place' else 'unknown_place' end as reason
from customer_address a
where not exists (
    select 1 from g
    where g.city = trim(lower(a.customer_city)) and g.state = trim(lower(a.customer_state))
      and g.city <> '' and g.state <> '')
