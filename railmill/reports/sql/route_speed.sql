with timed as (
    select route_id, avg(epoch_us(ending_ts) - epoch_us(starting_ts)) / 3.6e9 as avg_hours
    from (select distinct train_id, starting_ts, ending_ts from schedules)
    join trains using (train_id)
    group by all
)
select route_id, route_name, total_distance, avg_hours,
       if(avg_hours > 0, total_distance / avg_hours, null)::decimal(28,8)::decimal(22,2)
           as avg_speed_kmph
from timed
join routes using (route_id)
order by avg_speed_kmph desc nulls last, route_id
