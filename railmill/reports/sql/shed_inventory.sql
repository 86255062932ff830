with sheds as (
    select shed.shed_id, first(shed order by train_id) as described,
           count(distinct loco_id) as locomotives
    from trains
    where shed.shed_id is not null
    group by all
)
select shed_id, described.shed_name, described.shed_type, described.capacity, locomotives,
       described.capacity - locomotives as free_places,
       if(described.capacity > 0, 100 * locomotives / described.capacity, null)
           ::decimal(28,10)::decimal(22,2) as utilisation_percent
from sheds
