with division as (
    select division_id, arg_min(zone_id, station_id) as zone_id from stations group by all
), listed as (
    select staff_id, unnest(transfer_orders, recursive := true),
           generate_subscripts(transfer_orders, 1) as place
    from staff
), valid as (
    select * from listed
    join division using (division_id)
    where station_id is null or station_id in (select station_id from stations)
), winner as (
    select *, count(*) over (partition by staff_id) as valid_orders
    from valid
    qualify 1 = row_number() over (
        partition by staff_id order by ordered_at desc nulls last, place desc)
)
select staff_id, coalesce(winner.zone_id, staff.zone_id) as zone_id,
       coalesce(winner.division_id, staff.division_id) as division_id,
       if(place is null, staff.station_id, winner.station_id) as station_id,
       place is not null as transferred,
       coalesce(len(transfer_orders), 0) - coalesce(valid_orders, 0) as rejected_orders
from staff
left join winner using (staff_id)
