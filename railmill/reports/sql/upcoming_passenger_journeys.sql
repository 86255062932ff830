select pnr, passenger_id, passenger_name, gender, dob, user_id, train_name,
       origin.station_name as boarding_station, terminus.station_name as destination_station,
       starting_ts as departure
from (select distinct * from tickets) ticket
join (select distinct * from schedules)
    on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
join trains using (train_id)
join (select distinct * from passengers where dob is not null) using (pnr)
join stations origin on origin.station_id = ticket.boarding_station
join stations terminus on terminus.station_id = ticket.destination_station
where starting_ts >= timestamp '2026-05-03 12:00:00'
