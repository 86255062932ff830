with paid as (
    select distinct * from payments
), customers as (
    select payment_method, count(distinct user_id) as unique_customers
    from paid
    left join tickets using (transaction_id)
    group by all
), takings as (
    select payment_method, count(*) as total_transactions, unique_customers,
           sum(amount)::decimal(22,2) as total_revenue,
           avg(amount)::decimal(28,8)::decimal(12,2) as avg_transaction
    from paid
    join customers using (payment_method)
    group by all
)
select *,
       (100 * total_revenue / nullif(sum(total_revenue) over (), 0))::decimal(28,10)::decimal(22,2)
           as revenue_share_percent
from takings
order by total_revenue desc nulls first, payment_method
