with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
        geo_location.lat as lat, geo_location.lon as lon
    from us_cities
),
chicago as (select lat, lon from g where city = 'chicago' and state = 'il'),
gary as (select lat, lon from g where city = 'gary' and state = 'in'),
addr as (
    select customer_id, trim(lower(customer_city)) as city, trim(lower(customer_state)) as state
    from customer_address
),
target as (
    select * from addr
    where (state = 'ky' and city in ('concord', 'georgetown', 'ashland'))
       or (state = 'ca' and city in ('oakland', 'pleasant hill'))
       or (state = 'tx' and city in ('arlington', 'brownsville'))
),
prefs as (
    select customer_id, count(*) as food_pref_count
    from customer_survey where is_active group by customer_id
)
select c.first_name || ' ' || c.last_name as customer_name,
    t.city as customer_city, t.state as customer_state, p.food_pref_count,
    round((2 * 6371008.8 * asin(sqrt((case when (pow(sin((radians(chicago.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(chicago.lat)) * pow(sin((radians(chicago.lon) - radians(g.lon)) / 2), 2)) > 1 then 1.0 else (pow(sin((radians(chicago.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(chicago.lat)) * pow(sin((radians(chicago.lon) - radians(g.lon)) / 2), 2)) end))) / 1609)) as chicago_dist_miles,
    round((2 * 6371008.8 * asin(sqrt((case when (pow(sin((radians(gary.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(gary.lat)) * pow(sin((radians(gary.lon) - radians(g.lon)) / 2), 2)) > 1 then 1.0 else (pow(sin((radians(gary.lat) - radians(g.lat)) / 2), 2) + cos(radians(g.lat)) * cos(radians(gary.lat)) * pow(sin((radians(gary.lon) - radians(g.lon)) / 2), 2)) end))) / 1609)) as gary_dist_miles
from customer_data c
join target t on c.customer_id = t.customer_id
join prefs p on c.customer_id = p.customer_id
join g on g.city = t.city and g.state = t.state
cross join chicago cross join gary
