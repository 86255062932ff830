select train_id, train_name, count(*) as total_bookings,
       sum(passenger_count)::bigint as total_passengers,
       avg(passenger_count)::decimal(28,10)::decimal(12,2) as avg_passengers_per_booking
from (select distinct * from tickets)
join trains on train_id = schedule_train_id
group by all
order by avg_passengers_per_booking desc, train_id
