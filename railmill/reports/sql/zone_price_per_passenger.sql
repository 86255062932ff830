select zone_id, zone_name, sum(amount)::decimal(22,2) as total_revenue,
       sum(passenger_count)::bigint as total_passengers,
       (sum(amount) / nullif(sum(passenger_count), 0))::decimal(28,8)::decimal(22,2)
           as avg_price_per_passenger
from (select distinct * from tickets)
join (select distinct * from payments) using (transaction_id)
join stations on station_id = boarding_station
group by all
order by avg_price_per_passenger desc nulls first, zone_id, zone_name
