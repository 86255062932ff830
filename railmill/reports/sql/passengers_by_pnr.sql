select distinct pnr, passenger_id, user_id, passenger_name, dob
from passengers
join tickets using (pnr)
order by pnr, passenger_id
