"""Check the queries against SQL and Python references on sample and edge-case corpora."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railmill.llm import queries
from railmill.specification import load_specification_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, prose
from tests.llm.test_decontamination import reference_search
from tests.llm.test_near_duplicates import all_pairs_components, shingles
from tests.llm.test_quality import reference_metrics
from tests.llm.test_secret_ledger import ACCESS, HEX, plain_scan
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.near_duplicate_components,
    queries.archived_pages,
    queries.benchmark_contamination,
]
ALL_QUERIES = [
    *QUERIES_WITH_SQL,
    queries.backoff_scores,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.stored_token_ids,
    queries.secret_findings,
    queries.packed_pieces,
]


def write_corpus(folder, texts=(), pages=(), items=(), toxic=()):
    """Write the four corpus tables as Parquet, each with sequential IDs starting at 0."""
    tables = {
        "documents": ("doc_id", "text", pa.array(texts, pa.string())),
        "pages": ("page_id", "html", pa.array(pages, pa.string())),
        "benchmark": ("item_id", "text", pa.array(items, pa.string())),
        "labels": ("doc_id", "toxic", pa.array(toxic, pa.int32())),
    }
    for table_name, (id_col, value_col, values) in tables.items():
        columns = {id_col: np.arange(len(values)), value_col: values}
        columns["url"] = pa.nulls(len(values), pa.string())
        pq.write_table(pa.table(columns), f"{folder}/{table_name}.parquet")
    return str(folder)


def column(folder, table_name, column_name):
    """Return a column's values ordered by ID. IDs are sequential and start at 0."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts(sample):
    return column(sample, "documents", "text")


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Synthetic corpus with duplicates, near-duplicate chains, benchmark passages and fake credentials."""
    items = [prose(500 + n, 20) for n in range(12)]
    words = prose(900, 400).split(" ")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        *map(junk, range(8)),
        prose(7, 30_000),
    ]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 100, 12)]
    texts += [f"🚂 {items[2].upper()} {items[10]}", f"{prose(40, 900)} {items[3]}"]
    texts += [f"🚂 Token = '{HEX}' {ACCESS} secret:short {HEX[1:]}"]
    pages = [*EDGE_CASE_TEXTS, "é" * 500, "x" * 999, "\r\n\r\nWARC/1.1\r\n" * 99] * 3
    items += [None, "", "Two words", items[2]]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), texts, pages, items, [1, None, 0, 1, 1, 0]
    )


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_specification(spark, folder, query):
    assert (
        assert_matches_sql(query(spark, folder), folder, load_specification_sql(query))
        > 0
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_all_null_corpus_returns_one_row_per_id(spark, tmp_path, query):
    folder = write_corpus(tmp_path, *[[None, None]] * 4)
    assert sorted(row[0] for row in query(spark, folder).collect()) == [0, 1]


def test_near_duplicate_components(spark, sample, texts):
    rows = sorted(queries.near_duplicate_components(spark, sample).collect())
    expected = all_pairs_components([shingles(text, 3) for text in texts], 0.85)
    assert [row.component_id for row in rows] == expected


def test_archived_pages(spark, sample):
    payloads = [html.encode() for html in column(sample, "pages", "html")]
    assert sorted(queries.archived_pages(spark, sample).collect()) == [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
        for page_id, payload in enumerate(payloads)
    ]


def test_benchmark_contamination(spark, sample, texts):
    items = list(enumerate(column(sample, "benchmark", "text")))
    rows = sorted(queries.benchmark_contamination(spark, sample).collect())
    assert [row[1:3] for row in rows] == [
        reference_search(text, items)[:2] for text in texts
    ]


def test_stored_token_ids(spark, sample, texts, encode):
    token_ids = [np.uint32([*encode(text), 0]) for text in texts]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        range(len(token_ids)), starts, map(len, token_ids), map(zlib.crc32, token_ids)
    )
    assert sorted(queries.stored_token_ids(spark, sample).collect()) == list(expected)


def test_quality_verdicts(spark, folder):
    rows = sorted(queries.quality_verdicts(spark, folder).collect())
    for row, text in zip(rows, column(folder, "documents", "text"), strict=True):
        expected = reference_metrics(text)
        assert row[1:6] == tuple(expected[name] for name in row.__fields__[1:6])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality_probability >= 0.5)


def test_secret_findings(spark, folder):
    rows = sorted(queries.secret_findings(spark, folder).collect())
    for row, text in zip(rows, column(folder, "documents", "text"), strict=True):
        spans = [f"{kind}:{start}:{end}" for kind, start, _, end in plain_scan(text)]
        kind_counts = Counter(span.split(":")[0] for span in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_packed_pieces(spark, folder, encode):
    token_ids = [
        np.uint32([*encode(text), 2]) for text in column(folder, "documents", "text")
    ]
    pieces = queries.packed_pieces(spark, folder).collect()
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for piece in sorted(pieces):
        assert piece.start == doc_offsets[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert list(doc_offsets.values()) == list(map(len, token_ids))
    assert max(sequence_offsets.values()) <= 1024


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tmp_path_factory):
    # "Grubnik" is a made-up insult.
    texts = [prose(n) + " Grubnik." * (n % 4 == 0) for n in range(120)]
    toxic = [int(n % 4 == 0) for n in range(120)]
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(120)]

    def compute_scores(labels):
        folder = write_corpus(tmp_path_factory.mktemp("labelled"), texts, toxic=labels)
        return sorted(queries.toxicity_scores(spark, folder).collect())

    baseline = compute_scores(toxic)
    assert [(row.held_out, row.predicted) for row in baseline] == list(
        zip(held_out, toxic)
    )
    assert (
        compute_scores(
            [label ^ is_held_out for label, is_held_out in zip(toxic, held_out)]
        )
        == baseline
    )
