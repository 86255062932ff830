select schedule_train_id, schedule_starting_ts, station_id, report_id,
       coalesce(delay_minutes, 0) as delay_minutes, delay_reason, reported_time, live_status
from live_train_status
semi join schedules on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
semi join stations using (station_id)
where coalesce(delay_minutes, 0) >= 0
qualify 1 = row_number() over (
    partition by schedule_train_id, schedule_starting_ts, station_id
    order by reported_time desc, report_id desc)
