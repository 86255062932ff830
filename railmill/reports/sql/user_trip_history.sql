select pnr, user_id, user_name, train_name,
       origin.station_name as from_station, terminus.station_name as to_station,
       starting_ts as departure,
       coalesce(booking_ts, timestamp '2026-05-03 12:00:00') as booking_ts, passenger_count,
       if(starting_ts > timestamp '2026-05-03 12:00:00', 'Upcoming', 'Past') as trip_status,
       row_number() over (partition by user_id order by starting_ts desc, pnr) as trip_no
from (select distinct * from tickets)
join (select distinct * from schedules)
    on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
join registered_users using (user_id)
join trains using (train_id)
join stations origin on origin.station_id = boarding_station
join stations terminus on terminus.station_id = destination_station
