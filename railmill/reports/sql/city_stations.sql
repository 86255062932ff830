select station_id, city, station_name, if(is_junction, 'Junction', 'Regular') as station_type,
       division_name, zone_name
from stations
order by city, is_junction desc nulls first, station_name, station_id
