with paid as (
    select distinct *, coalesce(payment_time::date, date '2026-05-03') as payment_date
    from payments
), customers as (
    select payment_date, count(distinct user_id) as unique_customers
    from paid
    left join tickets using (transaction_id)
    group by all
)
select payment_date, count(*) as total_transactions, unique_customers,
       sum(amount)::decimal(22,2) as daily_revenue,
       avg(amount)::decimal(28,8)::decimal(12,2) as avg_ticket_price
from paid
join customers using (payment_date)
group by all
order by payment_date desc
