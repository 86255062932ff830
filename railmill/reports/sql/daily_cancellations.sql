with happenings as (
    select distinct coalesce(booking_ts::date, date '2026-05-03') as booking_date, pnr,
           false as refund
    from tickets
    union
    select coalesce(refund_date, date '2026-05-03'), pnr, true from ticket_refunds
), daily as (
    select booking_date, count(*) filter (not refund) as total_bookings,
           count(*) filter (refund) as cancelled_bookings
    from happenings
    group by all
)
select *, (100 * cancelled_bookings / total_bookings)::decimal(28,10)::decimal(22,2)
              as cancellation_rate_percent
from daily
where total_bookings > 0
order by booking_date desc
