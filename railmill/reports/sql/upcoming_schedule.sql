select train_id, starting_ts as departure_time, train_name, ending_ts as arrival_time,
       origin.station_name as source_station, terminus.station_name as destination_station
from (select distinct * from schedules)
join trains using (train_id)
join stations origin on origin.station_id = source_station_id
join stations terminus on terminus.station_id = destination_station_id
where starting_ts > timestamp '2026-05-03 12:00:00'
