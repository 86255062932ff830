with party as (
    select pnr, count(distinct passenger_id) as travelling from passengers group by all
), refunds as (
    select pnr, sum(refund_amount) as refunded from (select distinct * from ticket_refunds)
    group by all
)
select pnr, 'count_mismatch' as rule_name from tickets left join party using (pnr)
where passenger_count <> coalesce(travelling, 0)
union
select pnr, 'wrong_train' from tickets join passengers using (pnr)
where train_id <> schedule_train_id
union
select pnr, 'booked_before_payment' from tickets join payments using (transaction_id)
where booking_ts < payment_time
union
select pnr, 'over_refunded'
from tickets join payments using (transaction_id) join refunds using (pnr)
where refunded > amount
