with listed as (
    select *, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), coach as (
    select * from listed
    where coach_code is not null
    qualify place = min(place) over (partition by train_id, coach_code)
), booked as (
    select train_id, schedule_starting_ts as starting_ts, coach_code, count(*) as taken
    from (select distinct * from passengers)
    join (select distinct * from tickets) using (pnr)
    where train_id = schedule_train_id
    group by all
)
select train_id, starting_ts, coach_code, train_name, coach_type, total_seats,
       coalesce(taken, 0) as booked_seats, total_seats - booked_seats as available_seats,
       base_fare, class_name, class_multiplier,
       (base_fare::decimal(24,2) * class_multiplier * fare_multiplier)::decimal(22,2)
           as price_per_seat
from (select distinct train_id, starting_ts from schedules)
join coach using (train_id)
left join booked using (train_id, starting_ts, coach_code)
