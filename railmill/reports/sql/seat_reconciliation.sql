with listed as (
    select *, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
)
select train_id, coach_code, train_name, coach_type, total_seats as seats_configured,
       if(total_seats > 0, least(total_seats, 100), 0)::bigint as seats_defined
from listed
where coach_code is not null
qualify place = min(place) over (partition by train_id, coach_code)
