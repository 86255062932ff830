with habits as (
    select user_id, count(distinct pnr) as total_bookings,
           count(distinct refund_id) as cancelled_bookings
    from tickets
    left join ticket_refunds using (pnr)
    group by all
)
select user_id, user_name, email, total_bookings, cancelled_bookings,
       (100 * cancelled_bookings / total_bookings)::decimal(28,10)::decimal(22,2)
           as cancellation_rate
from habits
join registered_users using (user_id)
where cancellation_rate >= 50
order by cancellation_rate desc, user_id
