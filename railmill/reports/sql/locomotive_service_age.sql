with services as (
    select train_id, coalesce(maintenance_date, date '2026-05-03') as serviced
    from maintenance_records
)
select loco_id, first(loco_class order by train_id) as loco_class,
       first(shed.shed_name order by train_id) as shed_name, max(serviced) as last_service_date,
       (date '2026-05-03' - max(serviced))::int as days_since_service
from trains
left join services using (train_id)
group by all
order by days_since_service desc nulls last, loco_id
