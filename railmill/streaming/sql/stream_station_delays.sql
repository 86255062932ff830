with counted as (
    select distinct report_id, station_id, reported_time, coalesce(delay_minutes, 0) as delay
    from live_train_status
    where received_time <= reported_time + interval 2 hours
)
select station_id, time_bucket(interval 1 hour, reported_time) as window_start, count(*) as reports,
       count(*) filter (delay > 0) as delayed_reports, max(delay) as max_delay_minutes,
       avg(delay)::decimal(28,10)::decimal(12,2) as avg_delay_minutes
from counted
group by all
