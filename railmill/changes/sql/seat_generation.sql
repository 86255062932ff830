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
)
select train_id, coach_code, (seats_before + 1)::varchar as seat_number,
       berths[seats_before % len(berths) + 1] as berth_type
from numbered
