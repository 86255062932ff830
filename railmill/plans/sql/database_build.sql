with listed as (
    select train_id, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), coach as (
    select * from listed
    where coach_code is not null
    qualify place = min(place) over (partition by train_id, coach_code)
)
select 'station' as table_name, count(*) as row_count from stations
union all select 'division', count(distinct division_id) from stations
union all select 'zone', count(distinct zone_id) from stations
union all select 'route', count(*) from routes
union all select 'route_station', count(station_id)
    from (select distinct route_id, unnest(stops).station_id as station_id from routes)
union all select 'train', count(*) from trains
union all select 'train_class', count(distinct class_id) from trains
union all select 'locomotive', count(distinct loco_id) from trains
union all select 'maintenance_shed', count(distinct shed.shed_id) from trains
union all select 'coach', count(*) from coach
union all select 'seat', coalesce(sum(least(total_seats, 100)), 0)::bigint
    from coach where total_seats > 0
union all select 'staff', count(*) from staff
union all select 'department', count(distinct dept_id) from staff
union all select 'ticket_checker', count(checker) from staff
union all select 'driver', count(driver) from staff
union all select 'guard', count(guard) from staff
union all select 'maintenance_record', count(distinct maintenance_id) from maintenance_records
union all select 'maintenance_staff', count(staff_id)
    from (select distinct maintenance_id, unnest(staff_ids) as staff_id from maintenance_records)
union all select 'registered_user', count(*) from registered_users
union all select 'payment', count(distinct transaction_id) from payments
union all select 'tickets', count(distinct pnr) from tickets
union all select 'ticket_refund', count(distinct refund_id) from ticket_refunds
union all select 'schedule', count(distinct (train_id, starting_ts)) from schedules
union all select 'passenger', count(distinct (passenger_id, pnr)) from passengers
union all select 'live_train_status',
    count(distinct (schedule_train_id, schedule_starting_ts, station_id)) from live_train_status
