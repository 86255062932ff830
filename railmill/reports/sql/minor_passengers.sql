select distinct passenger_id, pnr, passenger_name, gender, dob, train_id, coach_code, seat_number,
       berth_pref
from passengers
where dob > date '2008-05-03'
order by dob desc, pnr, passenger_id
