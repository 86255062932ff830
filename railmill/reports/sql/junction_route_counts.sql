with calls as (select distinct route_id, unnest(stops).station_id as station_id from routes)
select station_id, station_name, city, count(*) as routes_passing_through
from calls
join stations using (station_id)
where is_junction
group by all
order by routes_passing_through desc, station_id
