with reports as (
    select *, coalesce(delay_minutes, 0) as delay
    from live_train_status
    join schedules on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
)
select train_id, starting_ts, station_id, reported_time, live_status, delay as delay_minutes,
       ending_ts + to_minutes(delay) as expected_end,
       max(delay) over (partition by train_id, starting_ts) as worst_delay_minutes
from reports
qualify 1 = row_number() over (
    partition by train_id, starting_ts order by reported_time desc, report_id desc)
