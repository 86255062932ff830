select pnr, user_name as passenger_name, email, phone, train_name, train_type,
       origin.station_name as boarding_station, origin.city as from_city,
       terminus.station_name as destination_station, terminus.city as to_city,
       starting_ts as journey_start, ending_ts as journey_end,
       ((epoch_us(ending_ts) - epoch_us(starting_ts)) / 3.6e9)::decimal(28,11)::decimal(12,2)
           as journey_hours,
       passenger_count, amount as ticket_fare, payment_method,
       coalesce(payment_time, timestamp '2026-05-03 12:00:00') as payment_time,
       if(starting_ts > timestamp '2026-05-03 12:00:00', 'Upcoming',
          if(ending_ts < timestamp '2026-05-03 12:00:00', 'Completed', 'In Progress'))
           as trip_status
from (select distinct * from tickets) ticket
join (select distinct * from schedules)
    on (train_id, starting_ts) = (schedule_train_id, schedule_starting_ts)
join (select distinct * from payments) using (transaction_id)
join registered_users using (user_id)
join trains using (train_id)
join stations origin on origin.station_id = ticket.boarding_station
join stations terminus on terminus.station_id = ticket.destination_station
