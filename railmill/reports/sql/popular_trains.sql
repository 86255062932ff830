select train_id, train_name, train_type, count(*) as total_bookings,
       sum(passenger_count)::bigint as total_passengers
from (select distinct * from tickets)
join trains on train_id = schedule_train_id
group by all
order by total_bookings desc, train_id
