with parent as (
    select 'stations' as target, station_id as id from stations
    union select 'routes', route_id from routes
    union select 'trains', train_id from trains
    union select 'staff', staff_id from staff
    union select 'users', user_id from registered_users
    union select 'tickets', pnr from tickets
    union select 'payments', transaction_id from payments
    union select 'runs', starting_ts || '|' || train_id from schedules
), run as (select distinct * from schedules
), ticket as (select distinct * from tickets
), passenger as (select distinct * from passengers
), refund as (select distinct * from ticket_refunds
), job as (select distinct * from maintenance_records
), report as (select distinct * from live_train_status
), rules (rule_name, target, ids) as (
    select 'routes.stops.station_id', 'stations', list(station_id)
        from (select distinct route_id, unnest(stops).station_id as station_id from routes)
    union all select 'trains.route_id', 'routes', list(route_id) from trains
    union all select 'staff.station_id', 'stations', list(station_id) from staff
    union all select 'staff.checker.station_id', 'stations', list(checker.station_id) from staff
    union all select 'staff.driver.train_id', 'trains', list(driver.train_id) from staff
    union all select 'staff.guard.train_id', 'trains', list(guard.train_id) from staff
    union all select 'schedules.train_id', 'trains', list(train_id) from run
    union all select 'schedules.route_id', 'routes', list(route_id) from run
    union all select 'schedules.source_station_id', 'stations', list(source_station_id) from run
    union all select 'schedules.destination_station_id', 'stations', list(destination_station_id)
        from run
    union all select 'tickets.boarding_station', 'stations', list(boarding_station) from ticket
    union all select 'tickets.destination_station', 'stations', list(destination_station)
        from ticket
    union all select 'tickets.user_id', 'users', list(user_id) from ticket
    union all select 'tickets.transaction_id', 'payments', list(transaction_id) from ticket
    union all select 'tickets.run', 'runs', list(schedule_starting_ts || '|' || schedule_train_id)
        from ticket
    union all select 'passengers.train_id', 'trains', list(train_id) from passenger
    union all select 'passengers.pnr', 'tickets', list(pnr) from passenger
    union all select 'ticket_refunds.pnr', 'tickets', list(pnr) from refund
    union all select 'maintenance_records.train_id', 'trains', list(train_id) from job
    union all select 'maintenance_records.staff_ids', 'staff',
        flatten(list(list_distinct(staff_ids)))
        from job
    union all select 'live_train_status.station_id', 'stations', list(station_id) from report
    union all select 'live_train_status.run', 'runs',
        list(schedule_starting_ts || '|' || schedule_train_id) from report
), missing as (
    select rule_name, count(*) as orphans
    from (select rule_name, target, unnest(ids) as id from rules)
    anti join parent using (target, id)
    where id is not null
    group by all
)
select rule_name, coalesce(list_count(ids), 0) as checked, coalesce(orphans, 0) as orphans
from rules
left join missing using (rule_name)
