"""Turn raw documents into packed training sequences.

Each stage reads the full output of the previous stage and writes its result as Parquet. All stages
except the last preserve the document columns, regardless of their names or nulls. Texts are never
truncated, and an empty input produces an empty output.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from railmill.llm.corpus import read_table
from railmill.llm.decontamination import drop_contaminated
from railmill.llm.near_duplicates import drop_near_duplicates
from railmill.llm.packing import pack_documents
from railmill.llm.quality_rules import drop_low_quality
from railmill.llm.secret_ledger import redact_secrets
from railmill.plans.outputs import claim_output
from railmill.sources import files
from railmill.sources.scratch import workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail the weighted quality rules.

    Null and empty texts are rejected. Rows with null or duplicate ids are evaluated independently.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group (80% similar on 5-word shingles).

    Texts with no words never match and are kept. Rows with a null id are dropped. For duplicate
    ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in which benchmark passages make up at least 5% of the words.

    Null and empty texts are kept. Rows with null or duplicate ids are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker and recompute ``n_chars``.

    All rows are kept, including duplicates and rows with a null id. Null texts remain null.
    """
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 1,024-token sequence.

    A null or empty text encodes to just the end token. Rows with a null id are dropped, and each
    id is packed once.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage is written atomically to a subdirectory of ``output_dir``, which defaults to a new
    directory under ``spark.checkpoint.dir``. Pass the directory of an interrupted run to resume it.
    A directory created for another ``sf_dir`` is rejected, as its stages hold different documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    source_path = files.qualify_path(spark, os.fspath(sf_dir))
    output_dir = claim_output(spark, output_dir, "corpus_pipeline", source_path)
    for name, stage in STAGES:
        if not files.exists(spark, f"{output_dir}/{name}"):
            with workspace(spark), files.publishing(
                spark, output_dir, name
            ) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
