select user_id,
       time_bucket(interval 1 hour, coalesce(booking_ts, timestamp '2026-05-03 12:00:00'))
           as hour_slot,
       count(distinct pnr) as bookings_in_hour
from tickets
where user_id is not null
group by all
order by bookings_in_hour desc, hour_slot, user_id
