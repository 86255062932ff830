with refunds as (
    select pnr, sum(refund_amount) as paid_back
    from (select distinct * from ticket_refunds)
    group by all
), sales as (
    select unnest(['station', 'division', 'zone', 'network']) as area_level,
           unnest([station_id, division_id, zone_id, 'ALL']) as area_id,
           coalesce(amount, 0) as paid, coalesce(paid_back, 0) as paid_back
    from (select distinct * from tickets)
    join (select distinct * from payments) using (transaction_id)
    join stations on station_id = boarding_station
    left join refunds using (pnr)
)
select area_level, area_id, count(*) as bookings, sum(paid)::decimal(22,2) as gross_revenue,
       sum(paid_back)::decimal(22,2) as refunded,
       sum(paid - paid_back)::decimal(22,2) as net_revenue
from sales
group by all
