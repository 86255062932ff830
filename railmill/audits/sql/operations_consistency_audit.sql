with listed as (
    select *, unnest(stops, recursive := true), generate_subscripts(stops, 1) as place from routes
), stop as (
    select *, lag(distance_from_source) over along as previous_km,
           lead(place) over along is null as is_last,
           departure_time::bigint - arrival_time as standing
    from listed
    where visiting_order is not null
    window along as (partition by route_id order by visiting_order, place)
), run as (
    select distinct * from schedules
), findings (rule_name, entity_id) as (
    select 'distance_not_rising', route_id from stop where distance_from_source <= previous_km
    union all
    select 'halt_mismatch', route_id from stop
    where halt_time <> standing + if(standing < 0, 86400, 0)
    union all
    select 'total_distance_mismatch', route_id from stop
    where is_last and distance_from_source <> total_distance
    union all
    select 'running_time_mismatch', train_id from run
    where running_time::hugeint * 1000000 <> epoch_us(ending_ts) - epoch_us(starting_ts)
    union all
    select 'route_mismatch', train_id from run join trains using (train_id)
    where run.route_id <> trains.route_id
    union all
    select 'coach_count_mismatch', train_id from trains where total_coaches <> len(coaches)
    union all
    select 'zone_mismatch', staff_id from staff
    semi join stations known using (division_id)
    anti join stations placed using (division_id, zone_id)
)
select *, count(*) as violations from findings group by all
