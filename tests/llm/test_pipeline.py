import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from railmill.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, junk, prose

# A fake credential.
SECRET = "0f" * 20
CLEAN_TEXTS = [prose(n) for n in range(100)]


def write_corpus(spark, folder, texts, doc_ids=None):
    documents(spark, texts, doc_ids).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = documents(spark, [prose(900, 30), prose(901, 30)], [9, 10])
    benchmark_df.withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [
        *CLEAN_TEXTS,
        f"{prose(100)} The token={SECRET} opens it.",
        CLEAN_TEXTS[1],
        f"{CLEAN_TEXTS[2]} So it is.",
        f"{prose(103)} {prose(900, 30)} {prose(901, 30)}",
        *map(junk, range(200, 220)),
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [*range(len(texts)), 5, None]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*texts, *CLEAN_TEXTS[5:7]], doc_ids
    )


def test_applies_every_stage_and_reuses_outputs_on_rerun(spark, corpus, output, encode):
    pieces = index_by_id(corpus_pipeline.run(spark, corpus, output))
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [106, 102, 101, 101]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)

    expected_texts = [*CLEAN_TEXTS, f"{prose(100)} The token=[SECRET] opens it."]
    actual = {
        doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in pieces.items()
    }
    assert actual == {
        doc_id: [*encode(text), 2] for doc_id, text in enumerate(expected_texts)
    }

    output_paths = sorted(Path(output).rglob("*"))
    assert index_by_id(corpus_pipeline.run(spark, corpus, output)) == pieces
    assert sorted(Path(output).rglob("*")) == output_paths


def test_handles_empty_corpus_and_rejects_resume_with_different_corpus(
    spark, corpus, tmp_path, output
):
    empty_corpus = write_corpus(spark, tmp_path / "empty", [])
    assert corpus_pipeline.run(spark, empty_corpus, output).collect() == []
    assert corpus_pipeline.run(spark, f"{empty_corpus}/", output).collect() == []
    with pytest.raises(ValueError, match="use another folder"):
        corpus_pipeline.run(spark, corpus, output)


def test_checksums_of_item_ids_secret_spans_and_token_ids(spark, corpus, encode):
    def get_row(query, doc_id):
        return query(spark, corpus).filter(f"doc_id = {doc_id}").first()

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert get_row(queries.benchmark_contamination, 103) == (
        103,
        180,
        60,
        2,
        sha256("10,9"),
        True,
    )
    start = len(prose(100)) + len(" The ")
    spans = f"assign:{start}:{start + 46},hex:{start + 6}:{start + 46}"
    assert get_row(queries.secret_findings, 100) == (100, 1, 0, 1, sha256(spans), spans)
    first_tokens = encode(CLEAN_TEXTS[0])
    second_tokens = encode(CLEAN_TEXTS[1])
    stored_crc, packed_crc = (
        zlib.crc32(np.uint32([*second_tokens, end_id])) for end_id in (0, 2)
    )
    assert get_row(queries.stored_token_ids, 1) == (
        1,
        len(first_tokens) + 1,
        len(second_tokens) + 1,
        stored_crc,
    )
    assert get_row(queries.packed_pieces, 1)[:5] == (
        1,
        0,
        0,
        len(second_tokens) + 1,
        packed_crc,
    )


@pytest.mark.parametrize(
    "query, rows, agreement",
    [
        (queries.toxicity_scores, "held_out", "predicted = toxic"),
        (queries.quality_scores, "true", "predicted = quality"),
        (queries.quality_verdicts, "NOT base_failed", "int(kept) = quality"),
    ],
)
def test_model_accuracy_on_unseen_labels(spark, data_dir, query, rows, agreement):
    folder = str(data_dir / "sf0.1")
    labelled_df = query(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.filter(rows).selectExpr(f"avg(int({agreement}))").first()[0] > 0.98
    )
