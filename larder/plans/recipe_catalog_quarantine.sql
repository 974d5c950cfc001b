with checked as (
    select recipe_id, tag_list,
        case when tag_list is null then 'missing'
             when not json_valid(tag_list) then 'invalid_json'
             when json_type(tag_list) <> 'ARRAY' then 'not_array' end as pre
    from recipe
),
arrays as (
    select recipe_id, tag_list,
        json_extract(case when pre is null then tag_list end, '$[*]') as elems
    from checked
)
select recipe_id, tag_list, pre as reason from checked where pre is not null
union all
select recipe_id, tag_list, 'bad_element' as reason from arrays
where elems is not null and len(list_filter(elems, lambda e: json_type(e) <> 'VARCHAR')) > 0
