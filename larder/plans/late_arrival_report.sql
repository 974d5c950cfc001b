with raw as (
    select cast(timezone('UTC', event_timestamp) as date) as event_day,
        (epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000.0::double as delay
    from website_activity where event_timestamp is not null
)
select event_day, count(*) as num_rows,
    count(*) filter (where delay > 3600) as num_late,
    count(*) filter (where delay < 0) as num_early,
    max(delay) as max_delay_seconds,
    (count(*) filter (where delay > 3600)) / count(*) as share_late
from raw group by event_day
