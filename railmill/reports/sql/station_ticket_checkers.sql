select staff_id, stations.station_id, station_name, staff_name as ticket_checker, checker.fine_log
from staff
join stations on stations.station_id = checker.station_id
order by stations.station_id, ticket_checker, staff_id
