select train_id, starting_ts, train_name, train_type, route_name, ending_ts,
       source_station_id, destination_station_id,
       origin.station_name as source_station, terminus.station_name as destination_station
from (select distinct * exclude (route_id) from schedules)
join trains using (train_id)
join routes using (route_id)
join stations origin on origin.station_id = source_station_id
join stations terminus on terminus.station_id = destination_station_id
where starting_ts >= timestamp '2026-04-15' and starting_ts <= timestamp '2026-04-16 23:59:59'
