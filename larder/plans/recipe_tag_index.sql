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
