select staff_id, staff_name, staff_role, dept_id, station_id, division_id, zone_id, phone, email,
       salary,
       row_number() over (partition by staff_role order by staff_name, staff_id) as position_in_role
from staff
