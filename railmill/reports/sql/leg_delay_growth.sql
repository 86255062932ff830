with latest as (
    select *, coalesce(delay_minutes, 0)::bigint as delay
    from live_train_status
    qualify 1 = row_number() over (
        partition by schedule_train_id, schedule_starting_ts, station_id
        order by reported_time desc, report_id desc)
), passed as (
    select station_id as from_station_id, lead(station_id) over along as to_station_id,
           lead(delay) over along - delay as gain
    from latest
    window along as (
        partition by schedule_train_id, schedule_starting_ts order by reported_time, report_id)
)
select from_station_id, to_station_id, count(*) as passages, count(*) filter (gain > 0) as worsened,
       max(gain) as max_gain_minutes, avg(gain)::decimal(28,10)::decimal(12,2) as avg_gain_minutes
from passed
where to_station_id is not null
group by all
