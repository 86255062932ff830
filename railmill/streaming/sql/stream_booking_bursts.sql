select user_id, time_bucket(interval 1 hour, booking_ts) as hour_slot,
       count(distinct pnr) as bookings_in_hour,
       min(booking_ts) as first_booking_ts, max(booking_ts) as last_booking_ts
from tickets
where user_id is not null and booking_ts is not null
group by all
having bookings_in_hour >= 3
