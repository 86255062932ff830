with locomotive as (
    select * from trains qualify train_id = min(train_id) over (partition by loco_id)
)
select loco_id, shed.shed_id, shed.shed_name, shed.shed_type, loco_class
from locomotive
where shed.shed_id is not null
order by shed.shed_id, loco_id
