with driving as (
    select driver.train_id, staff_id as driver_id, staff_name as driver_name from staff
), guarding as (
    select guard.train_id, staff_id as guard_id, staff_name as guard_name from staff
)
select train_id, driver_id, driver_name, guard_id, guard_name
from trains
left join driving using (train_id)
left join guarding using (train_id)
order by train_id, driver_id, guard_id
