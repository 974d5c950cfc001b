with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
),
chicago as (select lat, lon from g where city = 'chicago' and state = 'il'),
gary as (select lat, lon from g where city = 'gary' and state = 'in')
select g.city, g.state, g.lat, g.lon,
    (2 * 6371008.8 * asin(sqrt((case when (pow(sin((radians(chicago.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(chicago.lat)) * pow(sin((radians(chicago.lon) - radians(g.lon)) / 2), 2)) > 1 then 1.0 else (pow(sin((radians(chicago.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(chicago.lat)) * pow(sin((radians(chicago.lon) - radians(g.lon)) / 2), 2)) end))) / 1609) as chicago_miles,
    (2 * 6371008.8 * asin(sqrt((case when (pow(sin((radians(gary.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(gary.lat)) * pow(sin((radians(gary.lon) - radians(g.lon)) / 2), 2)) > 1 then 1.0 else (pow(sin((radians(gary.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(gary.lat)) * pow(sin((radians(gary.lon) - radians(g.lon)) / 2), 2)) end))) / 1609) as gary_miles
from g cross join chicago cross join gary
