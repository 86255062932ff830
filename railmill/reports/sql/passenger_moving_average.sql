with daily as (
    select schedule_starting_ts::date as travel_date,
           sum(passenger_count)::bigint as total_passengers
    from (select distinct * from tickets)
    group by all
)
select *, (count(*) over week)::int as days_in_window, avg(total_passengers) over week as moving_avg
from daily
window week as (order by travel_date range interval 6 days preceding)
