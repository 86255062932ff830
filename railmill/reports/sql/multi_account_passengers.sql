select passenger_name, dob, count(distinct user_id) as accounts, count(distinct pnr) as bookings,
       min(user_id) as first_user_id
from passengers
join tickets using (pnr)
where dob is not null and user_id is not null
group by all
having accounts >= 2
