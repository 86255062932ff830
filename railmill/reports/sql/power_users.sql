select user_id, user_name, count(*) as total_bookings
from (select distinct * from tickets)
join registered_users using (user_id)
group by all
having total_bookings >= 3
order by total_bookings desc, user_id
