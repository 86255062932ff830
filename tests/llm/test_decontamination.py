from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from railmill.llm import decontamination, words
from railmill.llm.decontamination import (
    redact_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_tokenize,
    prose,
    make_invalid_id_df,
    ngrams,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def reference_search(text, items):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    get_doc_ngrams = cache(lambda size: ngrams(words, size))
    for item_id, item in items:
        size = min(13, len(reference_tokenize(item)))
        item_ngrams = set(ngrams(reference_tokenize(item), size)) if size else set()
        for start, ngram in enumerate(get_doc_ngrams(size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_bytes", [10**6, 700])
def test_hits_match_reference_with_one_or_many_benchmark_chunks(spark, max_bytes):
    items = [(n, prose(n, 10 + 3 * n)) for n in range(11)]
    items += [
        (20, prose(5, 25)),
        (21, "two WORDS"),
        (22, "🚂"),
        (23, ""),
        (24, None),
        items[2],
    ]
    items += [(None, prose(30, 13))]
    texts = [
        f"{prose(100 + n, 20 * n)} {text} {prose(7, 20)}"
        for n, (_, text) in enumerate(items)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(9, 12),
        prose(8, 30).upper().replace(" ", " -- "),
        "two",
        "words",
    ]
    texts += [f"{prose(50, 60_000)} {items[10][1]}"]
    docs = documents(spark, texts)
    rows_by_id = index_by_id(
        find_contamination(docs, benchmark(spark, items), 13, 0.05, max_bytes)
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_search(text, items)
        assert (
            sum(len(reference_tokenize(text[start:end])) for start, end in row.spans)
            == row.n_hit
        )


def test_drops_document_at_five_percent_overlap(spark):
    docs = documents(spark, ["answer " + "x " * 19, "answer " + "x " * 20, None])
    filtered_df = drop_contaminated(docs, benchmark(spark, [(1, "Answer?")]))
    assert filtered_df.collect() == docs.filter("doc_id > 0").collect()


def test_redacts_benchmark_passages(spark):
    docs = documents(
        spark, ["🚂 Keep. The red, FOX jumps! é the red fox", "untouched", None]
    )
    benchmark_df = benchmark(spark, [(1, "the red fox"), (2, "fox jumps")])
    redacted_df = redact_benchmark_passages(docs, benchmark_df, marker="…")
    assert redacted_df.dtypes == docs.dtypes
    expected = [("🚂 Keep. …! é …", 14), ("untouched", 9), (None, None)]
    assert redacted_df.orderBy("doc_id").select("text", "n_chars").collect() == expected


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        words, "hash_spans", lambda _, starts, ends: np.ones(len(ends), np.uint64)
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    hits = decontamination._WindowIndex(items, 13).hits(pa.array(["x y", "x c d"]))
    assert hits.field("item_ids").to_pylist() == [[], ["2"]]


def test_checks_rows_with_null_or_duplicate_ids(spark):
    result_df = find_contamination(
        make_invalid_id_df(spark, "a"), benchmark(spark, [(1, "a")])
    )
    assert [row.n_hit for row in result_df.collect()] == [1, 1, 1, 1, 1, 0]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert result_df.collect() == [(0, 2, 0, [], [], False)]
