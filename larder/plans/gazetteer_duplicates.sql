with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
)
select city, state, count(*) as num_rows,
    count(distinct case when lat is not null and lon is not null then (lat, lon) end) as num_locations
from g group by city, state having count(*) > 1
