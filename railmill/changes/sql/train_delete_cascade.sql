with in_use as (
    select train_id from schedules
    semi join tickets on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
    union select train_id from passengers
    union select driver.train_id from staff where driver.train_id is not null
    union select guard.train_id from staff where guard.train_id is not null
), listed as (
    select train_id, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), coach as (
    select * from listed
    where coach_code is not null
    qualify place = min(place) over (partition by train_id, coach_code)
), belongings as (
    select train_id, 'run' as kind, starting_ts::varchar as item, '' as part from schedules
    union
    select train_id, 'report', report_id::varchar, '' from schedules
    join live_train_status on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
    union
    select train_id, 'coach', coach_code, '' from coach
    union
    select train_id, 'seat', coach_code,
           unnest(range(least(coalesce(total_seats, 0), 100)))::varchar
    from coach
    union
    select train_id, 'record', maintenance_id, '' from maintenance_records
    union
    select train_id, 'assignment', maintenance_id, unnest(staff_ids) from maintenance_records
), withdrawn as (
    select train_id, train_id in (from in_use) as blocked
    from trains
    where train_status = 'Withdrawn'
)
select train_id, blocked,
       count(part) filter (kind = 'run') as runs_deleted,
       count(part) filter (kind = 'report') as reports_deleted,
       count(part) filter (kind = 'coach') as coaches_deleted,
       count(part) filter (kind = 'seat') as seats_deleted,
       count(part) filter (kind = 'record') as records_deleted,
       count(part) filter (kind = 'assignment') as assignments_deleted
from withdrawn
left join (from belongings anti join in_use using (train_id)) using (train_id)
group by all
