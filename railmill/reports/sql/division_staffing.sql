with division as (
    select division_id, arg_min(division_name, station_id) as division_name,
           arg_min(zone_name, station_id) as zone_name
    from stations
    group by all
)
select division.*, count(staff_id) as staff_count,
       avg(salary)::decimal(28,8)::decimal(12,2) as avg_salary
from division
left join staff using (division_id)
group by all
order by staff_count desc, division_id
