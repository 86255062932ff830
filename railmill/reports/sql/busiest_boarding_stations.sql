with boardings as (
    select station_id, station_name, city, is_junction, count(*) as total_boardings,
           sum(passenger_count)::bigint as total_passengers
    from (select distinct * from tickets)
    join stations on station_id = boarding_station
    group by all
)
select *, row_number() over (order by total_boardings desc, station_id)::int as rank_no
from boardings
qualify rank_no <= 5
order by rank_no
