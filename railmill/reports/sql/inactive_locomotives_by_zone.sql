with division as (
    select * from stations qualify station_id = min(station_id) over (partition by division_id)
)
select zone_id, zone_name, count(distinct loco_id) as locomotives,
       count(distinct loco_id) filter (train_status <> 'Active') as inactive_locomotives,
       count(distinct loco_id) filter (shed.inspection_flag) as under_inspection
from trains
join division on division.division_id = shed.division_id
group by all
