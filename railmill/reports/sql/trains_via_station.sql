with calls as (select route_id, route_name, unnest(stops).station_id as station_id from routes)
select distinct station_id, train_id, train_name, route_name
from calls
join trains using (route_id)
semi join stations using (station_id)
