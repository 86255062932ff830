with latest as (
    select schedule_train_id, schedule_starting_ts, station_id,
           last(coalesce(delay_minutes, 0) order by reported_time, report_id) as delay
    from live_train_status
    group by all
), means as (
    select station_id, station_name, city,
           avg(delay)::decimal(28,10)::decimal(12,2) as avg_delay_minutes, count(*) as reports
    from latest
    join stations using (station_id)
    group by all
)
select *,
       row_number() over (order by avg_delay_minutes desc, reports desc, station_id)::int as rank_no
from means
qualify rank_no <= 5
order by rank_no
