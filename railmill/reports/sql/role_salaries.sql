select staff_role, count(*) as staff_count, sum(salary)::decimal(22,2) as total_salary,
       avg(salary) as avg_salary
from staff
group by all
order by total_salary desc, staff_role
