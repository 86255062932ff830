with division as (
    select division_id, arg_min(division_name, station_id) as division_name
    from stations group by all
), zone as (
    select zone_id, arg_min(zone_name, station_id) as zone_name from stations group by all
)
select staff_id, staff_name, staff_role, salary, phone, email, station_name, city,
       division_name, zone_name
from staff
join division using (division_id)
join zone using (zone_id)
left join (select station_id, station_name, city from stations) using (station_id)
