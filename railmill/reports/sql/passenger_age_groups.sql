select case when dob > date '2008-05-03' then 'Less than 18'
            when dob > date '1991-05-03' then '18 - 35'
            when dob > date '1966-05-03' then '35 - 60'
            else '60 or more' end as age_group,
       count(distinct (pnr, passenger_id)) as passenger_count
from passengers
where dob is not null
group by all
order by passenger_count desc, age_group
