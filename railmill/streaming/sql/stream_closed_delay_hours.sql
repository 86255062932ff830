with timed as (
    select distinct report_id, station_id, coalesce(delay_minutes, 0) as delay,
           time_bucket(interval 1 hour, reported_time) as window_start,
           received_time < window_start + interval 3 hours as counted
    from live_train_status
)
select station_id, window_start, count(*) filter (counted) as reports,
       count(*) filter (counted and delay > 0) as delayed_reports,
       max(delay) filter (counted) as max_delay_minutes,
       (avg(delay) filter (counted))::decimal(28,10)::decimal(12,2) as avg_delay_minutes,
       count(*) filter (not counted) as late_reports,
       window_start + interval 3 hours <= timestamp '2026-05-03 12:00:00' as closed
from timed
group by station_id, window_start
