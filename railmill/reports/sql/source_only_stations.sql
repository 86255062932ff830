select station_id, station_name, city, count(*) as times_as_source
from (select distinct * from schedules)
join stations on station_id = source_station_id
where station_id not in (select destination_station_id from schedules)
group by all
order by times_as_source desc, station_id
