with texts as (
    select doc_id, null as item_id, false as is_item, text from documents
    union all
    select null, item_id::varchar, true, text from benchmark
), worded as (
    select doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), items as (
    select item_id, words, least(len(words), 13) as size from worded where is_item and len(words) > 0
), item_windows as (
    select item_id, array_to_string(words[place:place + size - 1], ' ') as passage
    from items, unnest(range(1, len(words) - size + 2)) places(place)
), document_words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place
    from worded where not is_item
), ahead as (
    select doc_id, place, list(word) over (
        partition by doc_id order by place rows between current row and 12 following) as words
    from document_words
), document_windows as (
    select doc_id, place, size, array_to_string(words[1:size], ' ') as passage
    from ahead join (select distinct size from items) on len(words) >= size
), hits as (
    select doc_id, item_id, unnest(range(place, place + size)) as place
    from document_windows join item_windows using (passage)
), totals as (
    select doc_id, len(words) as n_words, count(distinct place) as n_hit,
           count(distinct hits.item_id) as n_items,
           sha256(coalesce(string_agg(distinct hits.item_id, ',' order by hits.item_id), '')) as items_sha256
    from worded left join hits using (doc_id)
    where not is_item
    group by doc_id, n_words
)
select *, n_hit > 0 and 20 * n_hit >= n_words as contaminated from totals
