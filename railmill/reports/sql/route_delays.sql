with latest as (
    select schedule_train_id as train_id, schedule_starting_ts as starting_ts, station_id,
           last(coalesce(delay_minutes, 0) order by reported_time, report_id) as delay
    from live_train_status
    group by all
)
select route_id, route_name, avg(delay)::decimal(28,10)::decimal(12,2) as avg_delay_minutes,
       count(*) as reports
from latest
join (select distinct * from schedules) using (train_id, starting_ts)
join routes using (route_id)
group by all
order by avg_delay_minutes desc, route_id
