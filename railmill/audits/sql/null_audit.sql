with wide as (
    select 'stations' as table_name, count(*) as total_rows, count(columns(*)) from stations
    union all by name
    select 'routes' as table_name, count(*) as total_rows, count(columns(*)) from routes
    union all by name
    select 'trains' as table_name, count(*) as total_rows, count(columns(*)) from trains
    union all by name
    select 'staff' as table_name, count(*) as total_rows, count(columns(*)) from staff
    union all by name
    select 'registered_users' as table_name, count(*) as total_rows, count(columns(*))
    from registered_users
    union all by name
    select 'schedules' as table_name, count(*) as total_rows, count(columns(*)) from schedules
    union all by name
    select 'tickets' as table_name, count(*) as total_rows, count(columns(*)) from tickets
    union all by name
    select 'payments' as table_name, count(*) as total_rows, count(columns(*)) from payments
    union all by name
    select 'passengers' as table_name, count(*) as total_rows, count(columns(*)) from passengers
    union all by name
    select 'ticket_refunds' as table_name, count(*) as total_rows, count(columns(*))
    from ticket_refunds
    union all by name
    select 'maintenance_records' as table_name, count(*) as total_rows, count(columns(*))
    from maintenance_records
    union all by name
    select 'live_train_status' as table_name, count(*) as total_rows, count(columns(*))
    from live_train_status
), counted as (
    unpivot wide on columns(* exclude (table_name, total_rows)) into name column_name value filled
)
select table_name, column_name, total_rows, total_rows - filled as null_rows,
       case when column_name in (
                'booking_ts', 'payment_time', 'refund_date', 'maintenance_date', 'delay_minutes')
                then 'defaulted'
            when column_name in (
                'is_junction', 'shed', 'checker', 'driver', 'guard', 'transfer_orders',
                'running_time', 'ending_ts', 'berth_pref', 'work_notes', 'staff_ids',
                'delay_reason')
                or (table_name = 'staff' and column_name = 'station_id') then 'optional'
            else 'required' end as null_rule,
       null_rule = 'required' and null_rows > 0 as violated
from counted
