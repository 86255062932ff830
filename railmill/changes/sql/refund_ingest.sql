select distinct * replace (coalesce(refund_date, date '2026-05-03') as refund_date), case
    when pnr not in (select pnr from tickets) then 'unknown_pnr'
    when refund_amount < 0 then 'negative_amount'
    when length(reason_code) > 40 then 'too_long'
    else 'accepted' end as outcome
from ticket_refunds
