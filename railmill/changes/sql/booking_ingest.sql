with listed as (
    select train_id, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), coach as (
    select * from listed qualify place = min(place) over (partition by train_id, coach_code)
), seat as (
    select train_id, coach_code,
           unnest(generate_series(1, least(total_seats, 100)))::varchar as seat_number
    from coach
    where total_seats is not null
), ticket as (
    select distinct * replace (coalesce(booking_ts, timestamp '2026-05-03 12:00:00') as booking_ts)
    from tickets
), screened as (
    select *, case
        when not coalesce(
            transaction_id in (select transaction_id from payments where amount >= 0), false)
            then 'bad_payment'
        when row_number() over (partition by transaction_id order by booking_ts, pnr) > 1
            then 'payment_reused'
        when not coalesce(user_id in (select user_id from registered_users), false)
            then 'unknown_user'
        when boarding_station not in (select station_id from stations)
          or destination_station not in (select station_id from stations) then 'unknown_station'
        when not exists (
            from schedules
            where train_id = schedule_train_id and starting_ts = schedule_starting_ts)
            then 'unknown_run'
        when passenger_count < 1 then 'bad_count'
        when pnr in (select pnr from passengers where dob is null or length(passenger_name) > 100)
            then 'bad_passenger'
        when pnr in (
            select pnr from passengers anti join seat using (train_id, coach_code, seat_number))
            then 'unknown_seat'
        end as failure
    from ticket
), too_late as (
    select pnr
    from screened
    join passengers using (pnr)
    where failure is null
    qualify 1 < rank() over (
        partition by schedule_train_id, schedule_starting_ts, train_id, coach_code, seat_number
        order by booking_ts, pnr)
), checked as (
    select pnr, booking_ts,
           coalesce(failure, if(pnr in (from too_late), 'seat_taken', 'accepted')) as outcome
    from screened
)
select pnr, booking_ts,
       count(distinct passenger_id) filter (outcome = 'accepted') as passengers_written, outcome
from checked
left join passengers using (pnr)
group by all
