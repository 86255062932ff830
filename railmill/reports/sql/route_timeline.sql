with listed as (
    select route_id, unnest(stops, recursive := true), generate_subscripts(stops, 1) as place
    from routes
), numbered as (
    select *, row_number() over (partition by route_id order by visiting_order, place) as stop_no
    from listed
    where visiting_order is not null
), readings as (
    select route_id, stop_no, 'arrival' as kind, arrival_time::bigint as clock from numbered
    union all
    select route_id, stop_no, 'departure', departure_time from numbered
), wrapped as (
    select *, if(clock < lag(clock) over along, 86400, 0) as added
    from readings
    where clock is not null
    window along as (partition by route_id order by stop_no, kind)
), unrolled as (
    select *, (clock + sum(added) over along - first_value(clock) over along)::bigint as elapsed
    from wrapped
    window along as (partition by route_id order by stop_no, kind)
), timed as (
    select route_id, stop_no, station_id, distance_from_source,
           max(elapsed) filter (kind = 'arrival') as arrives,
           max(elapsed) filter (kind = 'departure') as departs
    from numbered
    left join unrolled using (route_id, stop_no)
    group by all
)
select route_id, stop_no::int as stop_no, station_id, arrives as arrives_after,
       departs as departs_after,
       (distance_from_source - lag(distance_from_source) over along)::decimal(12,2) as leg_km,
       arrives - lag(departs) over along as leg_seconds
from timed
window along as (partition by route_id order by stop_no)
