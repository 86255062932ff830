"""Queries that run each operator over a corpus folder and return a compact result per document.

The folder contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic), each stored as ``<table>.parquet``. Intermediate
files are written to a new folder under ``spark.checkpoint.dir``.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.llm.arrays import from_list_array
from railmill.llm.backoff import score_leave_one_out
from railmill.llm.corpus import read_table
from railmill.llm.decontamination import find_contamination
from railmill.llm.near_duplicates import near_duplicate_groups
from railmill.llm.packing import chunk_documents, assign_sequences
from railmill.llm.quality_classifier import score_quality, train_quality_scorer
from railmill.llm.quality_rules import judge_quality
from railmill.llm.secret_ledger import find_secrets
from railmill.llm.secret_rules import BASE_RULES
from railmill.llm.token_files import read_token_files, write_token_files
from railmill.llm.toxicity import score_toxicity, train_toxicity_model
from railmill.llm.warc import read_warc, resolve_revisits, write_warc
from railmill.sources.scratch import materialise, new_scratch_path


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_leave_one_out(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each payload's size and SHA-1."""
    path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), path)
    size = F.length("payload").cast("long")
    payload_cols = {"payload_bytes": size, "payload_digest": F.sha1("payload")}
    records = materialise(
        read_warc(spark, path).withColumns(payload_cols).drop("payload")
    )
    resolved = resolve_revisits(records, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the weighted quality rules, with its main measures."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = judge_quality(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id", *measures, "base_failed", "kept", "quality_probability"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on weak labels from the corpus."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(docs, train_quality_scorer(docs))
    return scored.withColumn("kept", F.col("predicted") == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sentence_spans = F.transform(
        "offending", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        F.array_join(sentence_spans, ",").alias("offending_sentences"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through token files and return their positions and checksums."""

    @F.arrow_udf("bigint")
    def compute_checksum(token_lists: pa.Array) -> pa.Array:
        token_ids, offsets = from_list_array(token_lists)
        tokens_per_doc = (
            doc_tokens.astype("<u4")
            for doc_tokens in np.split(token_ids, offsets[1:-1])
        )
        return pa.array(map(zlib.crc32, tokens_per_doc), pa.int64())

    path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path)
    stored = read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", compute_checksum("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan documents for credentials; return counts and a digest for base rules, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        formatted = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    chunks = chunk_documents(read_table(spark, folder, "documents"))
    return assign_sequences(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
