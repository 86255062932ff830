with listed as (
    select *, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), coach as (
    select * from listed
    where coach_code is not null
    qualify place = min(place) over (partition by train_id, coach_code)
)
select train_id, coach_type, train_name, count(*) as num_coaches,
       sum(total_seats)::bigint as total_seats
from coach
group by all
order by train_id, coach_type nulls last
