with runs as (select *, count(*) as deliveries from schedules group by all)
select *, case
    when train_id not in (select train_id from trains) then 'unknown_train'
    when route_id not in (select route_id from routes) then 'unknown_route'
    when source_station_id not in (select station_id from stations)
      or destination_station_id not in (select station_id from stations) then 'unknown_station'
    else 'loaded' end as outcome
from runs
