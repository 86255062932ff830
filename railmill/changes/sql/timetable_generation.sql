with listed as (
    select route_id, unnest(stops, recursive := true), generate_subscripts(stops, 1) as place
    from routes
), numbered as (
    select *, row_number() over (partition by route_id order by visiting_order, place) as stop_no,
           count(*) over (partition by route_id) as stop_count
    from listed
    where visiting_order is not null
), readings as (
    select route_id, 2 * stop_no as turn, arrival_time as clock from numbered where stop_no > 1
    union all
    select route_id, 2 * stop_no + 1, departure_time from numbered where stop_no < stop_count
), wrapped as (
    select route_id, clock < lag(clock) over (partition by route_id order by turn) as next_day
    from readings
    where clock is not null
), timed as (
    select route_id, a.station_id as source_station_id, z.station_id as destination_station_id,
           a.departure_time as departure,
           86400 * (select count(*) from wrapped w where w.route_id = a.route_id and next_day)
               + z.arrival_time - a.departure_time as running_time
    from numbered a
    join numbered z using (route_id)
    where a.stop_no = 1 and z.stop_no = z.stop_count and z.stop_no > 1
      and a.departure_time between 0 and 86399 and z.arrival_time between 0 and 86399
      and a.station_id in (select station_id from stations)
      and z.station_id in (select station_id from stations)
), judged as (
    select train_id, date '2026-05-18' + day::int as run_date, route_id as wanted_route, case
        when train_status <> 'Active' then 'not_active'
        when exists (
            from maintenance_records m
            where m.train_id = t.train_id and maintenance_status = 'In Progress'
              and coalesce(maintenance_date, date '2026-05-03') <= date '2026-05-18' + day::int
        ) then 'in_workshop'
        when route_id not in (select route_id from timed) then 'bad_route'
        when exists (
            from schedules s
            where s.train_id = t.train_id and starting_ts::date = date '2026-05-18' + day::int
        ) then 'already_scheduled'
        else 'created' end as outcome
    from (select *, unnest(range(14)) as day from trains) t
)
select train_id, run_date, outcome, route_id, source_station_id, destination_station_id,
       run_date + to_seconds(departure) as starting_ts, running_time,
       run_date + to_seconds(departure + running_time) as ending_ts
from judged
left join timed on route_id = wanted_route and outcome = 'created'
