select billable_type, billable_id, plan, updated_at
from billing where updated_at is not null and billable_type is not null
qualify row_number() over (partition by billable_type, billable_id order by updated_at desc, plan asc nulls last) = 1
