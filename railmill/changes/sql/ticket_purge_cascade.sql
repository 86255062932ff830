with purged as (
    select pnr from tickets where schedule_starting_ts < timestamp '2026-04-01'
), counted as (
    select 'tickets' as table_name, count(*) as rows_before,
           count(*) filter (pnr in (from purged)) as rows_deleted
    from (select distinct * from tickets)
    union all
    select 'passengers', count(*), count(*) filter (pnr in (from purged))
    from (select distinct * from passengers)
    union all
    select 'ticket_refunds', count(*), count(*) filter (pnr in (from purged))
    from (select distinct * from ticket_refunds)
)
select *, rows_before - rows_deleted as rows_kept from counted
