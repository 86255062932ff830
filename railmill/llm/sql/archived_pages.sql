with payloads as (
    select page_id, coalesce(html, '') as payload, max(page_id) over (partition by payload) as last_id
    from pages
), records as (
    select *, strlen(payload) >= 1000 and page_id < last_id as repeated from payloads
)
select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
       case when repeated then 'revisit' else 'response' end as record_type,
       case when repeated then last_id end as refers_to
from records
