with nearby as (
    select origin.station_id as origin_id, other.station_id
    from stations origin join stations other using (division_id)
    union
    select origin.station_id, other.station_id
    from stations origin join stations other using (zone_id)
), unserved as (
    select * from nearby where origin_id <> station_id
    except
    select source_station_id, destination_station_id from schedules
)
select origin_id, station_id, station_name, city,
       row_number() over (partition by origin_id order by station_name, station_id)::int as rank_no
from unserved
join stations using (station_id)
qualify rank_no <= 5
