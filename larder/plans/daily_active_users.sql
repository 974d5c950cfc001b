select event_date, count(distinct user_id) as active_users
from activity_rollup where event_date is not null group by event_date
