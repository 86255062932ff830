with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), document_words as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place
    from worded
), shingles as materialized (
    select distinct doc_id, concat_ws(' ', word, lead(word) over text, lead(word, 2) over text) as shingle
    from document_words
    window text as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 2, 1)
), sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by doc_id
), sharing as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle) group by one, other
), links as materialized (
    select one, other from sharing join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reach join links on one = reached
)
select doc_id, n_shingles, min(reached) as component_id, doc_id = component_id as kept
from sizes join reach using (doc_id) group by doc_id, n_shingles
