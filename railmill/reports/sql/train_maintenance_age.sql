with serviced as (
    select train_id, max(coalesce(maintenance_date, date '2026-05-03')) as last_maintenance
    from maintenance_records
    group by all
)
select train_id, train_name, last_maintenance,
       case last_maintenance >= date '2026-03-29'
           when true then 'IN_LAST_1 Month 5 Days'
           when false then 'OLDER_THAN_1 Month 5 Days'
           else 'NO_RECORD' end as maintenance_status
from trains
left join serviced using (train_id)
order by train_id
