with spending as (
    select user_id, user_name, sum(amount)::decimal(22,2) as total_spent,
           count(*) as total_bookings
    from (select distinct * from tickets)
    join (select distinct * from payments) using (transaction_id)
    join registered_users using (user_id)
    group by all
)
select *, row_number() over (order by total_spent desc, user_id)::int as rank_no
from spending
where total_spent is not null
qualify rank_no <= 10
order by rank_no
