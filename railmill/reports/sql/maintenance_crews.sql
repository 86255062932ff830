select distinct maintenance_id, staff_id, train_id,
       coalesce(maintenance_date, date '2026-05-03') as maintenance_date, staff_role
from (select *, unnest(staff_ids) as staff_id from maintenance_records)
join staff using (staff_id)
