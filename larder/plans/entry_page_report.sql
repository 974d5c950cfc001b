with timed as (
    select *, row_number() over (partition by session_id order by viewed_at, view_id) as n,
        count(*) over (partition by session_id) as pages,
        count(recipe_id) over (partition by session_id) as recipes
    from page_views where session_id is not null and viewed_at is not null
),
entries as (
    select cast(timezone('UTC', viewed_at) as date) as entry_day, pages, recipes,
        rtrim(split_part(split_part(lower(page), '?', 1), '#', 1), '/') as path,
        case when lower(referrer) like 'http://%' or lower(referrer) like 'https://%'
            then regexp_replace(substr(lower(referrer), strpos(referrer, '://') + 3), '[/:?#].*', '', 's') end as host
    from timed where n = 1
)
select entry_day, case when path = '' then '/' else path end as entry_page,
    nullif(case when starts_with(host, 'www.') then substr(host, 5) else host end, '') as referring_site,
    count(*) as num_visits, count(*) filter (where pages = 1) as num_single_page,
    count(*) filter (where recipes > 0) as num_with_recipe
from entries group by 1, 2, 3
