with listed as (
    select route_id, unnest(stops, recursive := true), generate_subscripts(stops, 1) as place
    from routes
), calls as (
    select train_id, starting_ts, station_id,
           row_number() over (partition by train_id, starting_ts order by visiting_order, place)
               as stop_no
    from (select distinct * from schedules)
    join listed using (route_id)
    where visiting_order is not null
), trips as (
    select pnr, train_id, starting_ts, passenger_count,
           min(stop_no) filter (station_id = boarding_station) as boards,
           min(stop_no) filter (station_id = destination_station) as leaves
    from tickets
    join calls on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
    group by all
), legs as (
    select train_id, starting_ts, stop_no::int as leg_no, station_id as from_station_id,
           lead(station_id) over along as to_station_id
    from calls
    window along as (partition by train_id, starting_ts order by stop_no)
    qualify lead(stop_no) over along is not null
)
select legs.*,
       coalesce(sum(passenger_count) filter (boards <= leg_no and leg_no < leaves), 0)::bigint
           as on_board
from legs
left join trips using (train_id, starting_ts)
group by all
