with services as (
    select train_id, coalesce(maintenance_date, date '2026-05-03') as serviced
    from maintenance_records
), locomotive as (
    select loco_id, min(train_id) as train_id, first(shed.shed_id order by train_id) as shed_id,
           max(serviced) as last_service_date
    from trains
    left join services using (train_id)
    group by all
)
select *, (date '2026-03-29' - last_service_date)::int as days_overdue,
       if(last_service_date is null, 'never_serviced', 'overdue') as reason
from locomotive
where last_service_date is null or last_service_date < date '2026-03-29'
