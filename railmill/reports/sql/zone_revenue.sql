select zone_id, zone_name, sum(amount)::decimal(22,2) as total_revenue, count(*) as total_bookings
from (select distinct * from tickets)
join (select distinct * from payments) using (transaction_id)
join stations on station_id = boarding_station
group by all
order by total_revenue desc nulls first, zone_id, zone_name
