select train_id, train_name,
       (sum(amount) / nullif(sum(passenger_count), 0))::decimal(28,8)::decimal(22,2)
           as avg_fare_per_passenger
from (select distinct * from tickets)
join (select distinct * from payments) using (transaction_id)
join trains on train_id = schedule_train_id
group by all
order by avg_fare_per_passenger desc nulls first, train_id
