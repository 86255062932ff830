with listed as (
    select train_id, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), coach as (
    select *, case coach_type
        when 'Sleeper' then 'Lower,Middle,Upper,Lower,Middle,Upper,Side Lower,Side Upper'
        when 'AC Third' then 'Lower,Middle,Upper,Lower,Middle,Upper,Side Lower,Side Upper'
        when 'AC Second' then 'Lower,Upper,Lower,Upper,Side Lower,Side Upper'
        when 'Exec Class' then 'Window,Aisle,Aisle,Window'
        when 'Chair Car' then 'Window,Middle,Aisle,Aisle,Window'
        else 'Window,Middle,Aisle,Aisle,Middle,Window' end as layout
    from listed
    where coach_code is not null
    qualify place = min(place) over (partition by train_id, coach_code)
), numbered as (
    select *, unnest(range(least(total_seats, 100))) as seats_before, split(layout, ',') as berths
    from coach
    where total_seats is not null
), seat as (
    select train_id, coach_code, (seats_before + 1)::varchar as seat_number,
           berths[seats_before % len(berths) + 1] as berth_type
    from numbered
), aboard as (
    select distinct p.*, starting_ts, coalesce(booking_ts, timestamp '2026-05-03 12:00:00') as booked
    from passengers p
    join tickets t on (t.pnr, schedule_train_id) = (p.pnr, p.train_id)
    join schedules s on (s.train_id, starting_ts) = (p.train_id, schedule_starting_ts)
), queue as (
    select pnr, passenger_id, train_id, starting_ts, berth_pref, row_number() over (
        partition by train_id, starting_ts order by booked, pnr, passenger_id) as queue_position
    from aboard
    where coach_code is null or seat_number is null
), free as (
    select *, row_number() over (
        partition by train_id, starting_ts order by coach_code, seat_number::int) as seat_position
    from seat
    join (select distinct train_id, starting_ts from queue) using (train_id)
    anti join aboard using (train_id, starting_ts, coach_code, seat_number)
), admitted as (
    from queue q
    semi join free f
      on (f.train_id, f.starting_ts, seat_position) = (q.train_id, q.starting_ts, queue_position)
), preferred as (
    select *, 'preferred' as outcome
    from (
        select *, berth_pref as berth_type, row_number() over (
            partition by train_id, starting_ts, berth_pref order by queue_position) as turn
        from admitted)
    join (
        select *, row_number() over (
            partition by train_id, starting_ts, berth_type order by seat_position) as turn
        from free) using (train_id, starting_ts, berth_type, turn)
), other as (
    select *, 'other_berth' as outcome
    from (
        select *, row_number() over (partition by train_id, starting_ts order by queue_position) turn
        from admitted anti join preferred using (pnr, passenger_id))
    join (
        select *, row_number() over (partition by train_id, starting_ts order by seat_position) turn
        from free anti join preferred using (train_id, starting_ts, seat_position)
    ) using (train_id, starting_ts, turn)
)
select pnr, passenger_id, q.train_id, q.starting_ts, q.queue_position::int as queue_position,
       coach_code, seat_number, berth_type, coalesce(outcome, 'waiting') as outcome
from queue q
left join (from preferred union all by name from other) using (pnr, passenger_id)
