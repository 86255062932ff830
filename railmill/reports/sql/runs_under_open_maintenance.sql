with unfinished as (
    select distinct maintenance_id, train_id,
           coalesce(maintenance_date, date '2026-05-03') as opened
    from maintenance_records
    where maintenance_status = 'In Progress'
), blocked as (
    select train_id, starting_ts, count(*) as open_records, min(opened) as open_since
    from (select distinct * from schedules)
    join unfinished using (train_id)
    where starting_ts > timestamp '2026-05-03 12:00:00' and starting_ts::date >= opened
    group by all
)
select blocked.*, count(pnr) as bookings,
       coalesce(sum(passenger_count), 0)::bigint as booked_passengers
from blocked
left join (select distinct * from tickets)
    on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
group by all
