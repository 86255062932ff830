select date_trunc('week', schedule_starting_ts)::date as week_start,
       isoyear(schedule_starting_ts)::int as iso_year, week(schedule_starting_ts)::int as iso_week,
       count(*) as total_bookings, sum(passenger_count)::bigint as total_passengers
from (select distinct * from tickets)
group by all
