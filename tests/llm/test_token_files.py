from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from railmill.llm import token_files, tokens
from railmill.llm.token_files import read_token_files, write_token_files
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    make_invalid_id_df,
)

TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(900)), prose(1, 60_000)]
IDS = [7 * n - 100 for n in range(len(TEXTS))]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    docs = documents(spark, TEXTS[::-1], IDS[::-1])
    write_token_files(docs, path, shard_text_bytes=400_000, stripe_bytes=20_000)
    return path


@pytest.fixture(scope="module")
def encoder(spark):
    return tokens.broadcast_encoder(spark, None, end_id=5).value


def encode_texts(encoder, texts):
    slices = encoder.encode(pa.record_batch({"text": pa.array(texts, pa.string())}))
    return [
        token_ids
        for _, encoded_slice in slices
        for token_ids in encoded_slice.to_pylist()
    ]


def test_token_ids_and_start_offsets_round_trip(spark, store, encode):
    expected = [[*encode(text), 0] for text in TEXTS]
    starts = accumulate(map(len, expected), initial=0)
    rows_by_id = index_by_id(read_token_files(spark, store))
    assert [tuple(rows_by_id[doc_id]) for doc_id in IDS] == list(
        zip(IDS, starts, map(len, expected), expected)
    )


def test_files_are_sorted_by_doc_id_and_have_multiple_stripes(store):
    files = [orc.ORCFile(path) for path in sorted(Path(store).glob("documents/*.orc"))]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == IDS
    assert len(files) > 1 and all(file.nstripes > 1 for file in files)


def test_stripes_have_run_length_encoding_row_indexes_and_bloom_filter(spark, store):
    apache = spark._jvm.org.apache
    path = apache.hadoop.fs.Path(str(next(Path(store).glob("documents/*.orc"))))
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(path, options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )


def test_doc_id_lookup_uses_predicate_pushdown(spark, store, encode):
    result_df = read_token_files(spark, store, [IDS[500], IDS[500] + 1])
    assert [row.ids for row in result_df.collect()] == [[*encode(TEXTS[500]), 0]]
    assert "In(doc_id" in support.executed_plan(result_df)


def test_caps_shard_count_and_reads_without_shuffle(spark, store, output, monkeypatch):
    monkeypatch.setattr(token_files, "MAX_SHARDS", 2)
    write_token_files(documents(spark, TEXTS, IDS), output, shard_text_bytes=100)
    assert len(list(Path(output).glob("documents/*.orc"))) == 2
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = read_token_files(spark, output)
        assert index_by_id(result_df) == index_by_id(read_token_files(spark, store))
        assert "hashpartitioning" not in support.executed_plan(result_df)


def test_deduplicates_rows_and_handles_empty_input(spark, output):
    write_token_files(make_invalid_id_df(spark, "a"), f"{output}/odd")
    rows = sorted(read_token_files(spark, f"{output}/odd").collect())
    assert rows == [(1, 0, 2, [64, 0]), (2, 2, 2, [64, 0])]
    write_token_files(documents(spark, []), f"{output}/empty")
    assert read_token_files(spark, f"{output}/empty").collect() == []


TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u2003\u3000\x1c.,!)#1éßя火🚂",
    "  ",
    "'s",
    "'",
    "the",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == [[*encode(text), 5] for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch, encode):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 40)
    monkeypatch.setattr(tokens, "SLICE_BYTES", 2000)
    encoder = tokens.broadcast_encoder(spark, None, end_id=5).value
    assert encode_texts(encoder, TEXTS[:60]) == [
        [*encode(text), 5] for text in TEXTS[:60]
    ]
