with g as (
    select trim(lower(city_name)) as city, trim(lower(state_abbr)) as state
    from us_cities
),
placed as (
    select c.customer_id
    from customer_data c
    join customer_address a on c.customer_id = a.customer_id
    join g on trim(lower(a.customer_city)) = g.city and trim(lower(a.customer_state)) = g.state
    where g.city <> '' and g.state <> ''
),
tag_rows as (
    select p.customer_id, t.tag_property as raw, trim(lower(t.tag_property)) as tag
    from placed p
    join customer_survey s on p.customer_id = s.customer_id and s.is_active
    join recipe_tags t on s.tag_id = t.tag_id
),
ranked as (
    select *, row_number() over (partition by customer_id order by raw asc nulls last) as pos
    from tag_rows
),
prefs as (
    select customer_id,
        max(tag) filter (where pos = 1) as food_pref_1,
        max(tag) filter (where pos = 2) as food_pref_2,
        max(tag) filter (where pos = 3) as food_pref_3
    from ranked where pos <= 3 group by customer_id
)
select * from prefs
