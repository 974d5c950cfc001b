with nearest as (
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
    )
    select * from nearest
),
geocodes as (
    with g as (
        select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state,
            geo_location.lat as lat, geo_location.lon as lon
        from us_cities
    )
    select a.address_id, a.customer_id, g.city, g.state, g.lat, g.lon
    from customer_address a
    join g on trim(lower(a.customer_city)) = g.city and trim(lower(a.customer_state)) = g.state
    where trim(lower(a.customer_city)) <> '' and trim(lower(a.customer_state)) <> ''
),
events as (
    with parsed as (
        select event_id, session_id, user_id, event_timestamp,
            case when json_valid(event_details) and json_type(event_details) = 'OBJECT'
                      and len(json_keys(event_details)) = len(list_distinct(json_keys(event_details)))
                 then event_details end as obj
        from website_activity
    )
    select distinct event_id, session_id, user_id, event_timestamp,
        json_extract_string(obj, '$.event') as event,
        json_extract_string(obj, '$.recipe_id') as recipe_id
    from parsed
),
views as (
    select user_id, recipe_id
    from events
    where event = 'view_recipe' and recipe_id is not null
    group by user_id, recipe_id
    qualify row_number() over (partition by user_id order by count(*) desc, recipe_id) = 1
)
select c.customer_id, nullif(trim(lower(c.email), ' '), '') as email,
    (select count(*) from customer_address a where a.customer_id = c.customer_id) as num_addresses,
    (select count(distinct address_id) from geocodes g where g.customer_id = c.customer_id) as num_placed_addresses,
    coalesce((select list_sort(list(distinct trim(lower(t.tag_property), ' ')))
              from customer_survey s join recipe_tags t on t.tag_id = s.tag_id
              where s.is_active and s.customer_id = c.customer_id and t.tag_property is not null), []) as preferences,
    (select min(shipping_distance_miles) from nearest n where n.customer_id = c.customer_id) as supplier_miles,
    (select count(*) from events e where e.user_id = cast(c.customer_id as varchar)) as num_events,
    (select max(event_timestamp) from events e where e.user_id = cast(c.customer_id as varchar)) as last_event_at,
    (select recipe_id from views v where v.user_id = cast(c.customer_id as varchar)) as top_recipe_id
from customer_data c
