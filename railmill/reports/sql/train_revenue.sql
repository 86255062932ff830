select train_id, train_name, count(*) as total_bookings,
       sum(passenger_count)::bigint as total_passengers,
       sum(amount)::decimal(22,2) as total_revenue
from (select distinct * from tickets)
join (select distinct * from payments) using (transaction_id)
join trains on train_id = schedule_train_id
group by all
order by total_revenue desc nulls first, train_id
