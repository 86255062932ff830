with listed as (
    select *, unnest(coaches, recursive := true), generate_subscripts(coaches, 1) as place
    from trains
), prices as (
    select train_id, coach_code,
           (base_fare::decimal(24,2) * class_multiplier * fare_multiplier)::decimal(22,2) as price
    from listed
    qualify place = min(place) over (partition by train_id, coach_code)
), fares as (
    select pnr, sum(price)::decimal(22,2) as list_fare
    from (select distinct * from passengers)
    left join prices using (train_id, coach_code)
    group by all
    having count(price) = count(*)
)
select distinct pnr, list_fare, amount as paid, (amount - list_fare)::decimal(22,2) as difference
from fares
join tickets using (pnr)
join payments using (transaction_id)
where amount <> list_fare
