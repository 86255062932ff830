select train_id, schedule_starting_ts as starting_ts, coach_code, seat_number,
       count(*) as claims, count(distinct pnr) as bookings,
       first(pnr order by coalesce(booking_ts, timestamp '2026-05-03 12:00:00'), pnr) as first_pnr
from (select distinct * from passengers)
join (select distinct * from tickets) using (pnr)
where train_id = schedule_train_id and coach_code is not null and seat_number is not null
group by all
having count(*) > 1
