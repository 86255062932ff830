with stop as (select unnest(stops, recursive := true) from routes
), coach as (select unnest(coaches, recursive := true) from trains
), ticket as (select distinct * from tickets
), payment as (select distinct * from payments
), passenger as (select distinct * from passengers
), refund as (select distinct * from ticket_refunds
), report as (select distinct * from live_train_status
), rules (rule_name, broken) as (
    select 'routes.total_distance', list(total_distance < 0) from routes
    union all select 'routes.stops.distance_from_source', list(distance_from_source < 0) from stop
    union all select 'trains.total_coaches', list(total_coaches < 0) from trains
    union all select 'trains.base_fare', list(base_fare < 0) from trains
    union all select 'trains.class_multiplier', list(class_multiplier <= 0) from trains
    union all select 'trains.shed.capacity', list(shed.capacity < 0) from trains
    union all select 'trains.coaches.total_seats', list(total_seats < 0) from coach
    union all select 'trains.coaches.fare_multiplier', list(fare_multiplier <= 0) from coach
    union all select 'staff.staff_name', list(length(staff_name) > 100) from staff
    union all select 'staff.salary', list(salary < 0) from staff
    union all select 'staff.checker.fine_log', list(checker.fine_log < 0) from staff
    union all select 'registered_users.user_name', list(length(user_name) > 100)
        from registered_users
    union all select 'registered_users.phone', list(length(phone) > 20) from registered_users
    union all select 'tickets.pnr', list(length(pnr) > 20) from ticket
    union all select 'tickets.passenger_count', list(passenger_count <= 0) from ticket
    union all select 'payments.amount', list(amount < 0) from payment
    union all select 'payments.payment_method', list(length(payment_method) > 40) from payment
    union all select 'passengers.passenger_name', list(length(passenger_name) > 100) from passenger
    union all select 'ticket_refunds.reason_code', list(length(reason_code) > 40) from refund
    union all select 'ticket_refunds.refund_amount', list(refund_amount < 0) from refund
    union all select 'live_train_status.delay_minutes', list(delay_minutes < 0) from report
    union all select 'live_train_status.live_status', list(length(live_status) > 40) from report
)
select rule_name, coalesce(list_count(broken), 0) as checked,
       coalesce(list_sum(broken::int[]), 0)::bigint as violations
from rules
