select dept_id, dept_name, count(*) as total_staff,
       avg(salary)::decimal(28,8)::decimal(12,2) as avg_salary,
       min(salary) as min_salary, max(salary) as max_salary,
       stddev_samp(salary)::decimal(28,8)::decimal(22,2) as salary_stddev,
       count(*) filter (salary > 100000) as high_earners
from staff
group by all
order by avg_salary desc, dept_id, dept_name
