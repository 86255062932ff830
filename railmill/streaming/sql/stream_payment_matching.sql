select distinct payments.transaction_id, pnr, payment_time, amount, booking_ts,
       if(pnr is null, 'unmatched', 'booked') as outcome
from payments
left join tickets
    on tickets.transaction_id = payments.transaction_id
    and booking_ts between payment_time - interval 15 minutes and payment_time + interval 15 minutes
where payment_time is not null
