select schedule_starting_ts::date as travel_date, sum(passenger_count)::bigint as total_passengers
from (select distinct * from tickets)
group by all
order by travel_date desc
