with keyed as (
    select 'routes.route_name' as rule_name, list((route_name, to_json(t))) as entries from routes t
    union all select 'trains.loco_id', list((loco_id, to_json(t))) from trains t
    union all select 'staff.email', list((email, to_json(t))) from staff t
    union all select 'staff.phone', list((phone, to_json(t))) from staff t
    union all select 'staff.driver.driving_license_no',
        list((driver.driving_license_no, to_json(t))) from staff t
    union all select 'registered_users.email', list((email, to_json(t))) from registered_users t
    union all select 'registered_users.phone', list((phone, to_json(t))) from registered_users t
    union all select 'schedules.key', list((starting_ts || '|' || train_id, to_json(t)))
        from schedules t
    union all select 'tickets.pnr', list((pnr, to_json(t))) from tickets t
    union all select 'tickets.transaction_id', list((transaction_id, to_json(t))) from tickets t
    union all select 'payments.transaction_id', list((transaction_id, to_json(t))) from payments t
    union all select 'passengers.key', list((to_json([passenger_id, pnr])::varchar, to_json(t)))
        from passengers t
    union all select 'ticket_refunds.refund_id', list((refund_id, to_json(t))) from ticket_refunds t
    union all select 'maintenance_records.maintenance_id', list((maintenance_id, to_json(t)))
        from maintenance_records t
    union all select 'live_train_status.key',
        list((schedule_starting_ts || to_json([schedule_train_id, station_id]), to_json(t)))
        from live_train_status t
), repeated as (
    select rule_name, count(*) as row_count, count(distinct entry[2]) as variants
    from (select rule_name, unnest(entries) as entry from keyed)
    where entry[1] is not null
    group by rule_name, entry[1]
    having row_count > 1
)
select rule_name, count(row_count) as repeated_keys,
       coalesce(sum(row_count - 1), 0)::bigint as surplus_rows,
       count(*) filter (variants > 1) as conflicting_keys
from (select rule_name from keyed)
left join repeated using (rule_name)
group by all
