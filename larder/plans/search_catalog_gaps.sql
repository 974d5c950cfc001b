with outcomes as (
    with parsed as (
        select event_id, session_id, user_id, event_timestamp,
            case when json_valid(event_details) and json_type(event_details) = 'OBJECT'
                      and len(json_keys(event_details)) = len(list_distinct(json_keys(event_details)))
                 then event_details end as obj
        from website_activity
        where session_id is not null and event_timestamp is not null
    ),
    events as (
        select event_id, session_id, user_id, event_timestamp as happened,
            json_extract_string(obj, '$.event') as event,
            json_extract_string(obj, '$.recipe_id') as recipe_id,
            min(nullif(trim(lower(json_extract_string(obj, '$.search_term')), ' '), '')) as term
        from parsed
        group by all
    ),
    searches as (
        select row_number() over () as id, session_id, term, happened,
            (select min(n.happened) from events n where n.event = 'search' and n.session_id = s.session_id and n.happened > s.happened) as until
        from events s
        where event = 'search'
    ),
    views as (
        select s.id, s.term, v.recipe_id
        from searches s
        join events v on v.event = 'view_recipe' and v.session_id = s.session_id
            and v.happened > s.happened and (s.until is null or v.happened < s.until)
        where s.term is not null
    ),
    top as (
        select term, recipe_id
        from views
        where recipe_id is not null
        group by term, recipe_id
        qualify row_number() over (partition by term order by count(distinct id) desc, recipe_id) = 1
    )
    select s.term, count(*) as num_searches,
        count(*) filter (where s.id in (select id from views)) as num_with_view,
        any_value(top.recipe_id) as top_recipe_id
    from searches s
    left join top on top.term = s.term
    where s.term is not null
    group by s.term
),
tags as (
    with parsed as (
        select recipe_id, recipe_name,
            case when json_valid(tag_list) and json_type(tag_list) = 'ARRAY' then tag_list end as arr
        from recipe
    ),
    elems as (
        select recipe_id, recipe_name, unnest(json_extract(arr, '$[*]')) as e
        from parsed where arr is not null
    ),
    tag_index as (
        select recipe_id, recipe_name, trim(replace(json_extract_string(e, '$'), '"', '')) as recipe_tag
        from elems where json_type(e) = 'VARCHAR'
    )
    select * from tag_index
),
recipe_words as (
    select recipe_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) as word
    from (select recipe_id, recipe_name as text from recipe
          union all
          select recipe_id, recipe_tag from tags)
),
recipes as (
    select recipe_id, list(distinct word) as has
    from recipe_words
    group by recipe_id
),
terms as (
    select term, num_searches, list_distinct(regexp_extract_all(lower(term), '[\p{L}\p{M}\p{N}]+')) as words
    from outcomes
)
select term, num_searches,
    list_sort(list_filter(words, lambda word: not list_contains(known, word))) as missing_words
from terms
cross join (select coalesce(list(distinct word), []) as known from recipe_words)
where len(words) > 0 and not exists (select 1 from recipes where list_has_all(has, words))
