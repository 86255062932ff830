"""Read and write token ids as ORC files, sorted by ascending document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks read in parallel. Each
stripe has a row index and Bloom filters on ``doc_id``, so a lookup skips files, stripes and row
groups using only their metadata. A token store has two directories::

    documents/    one file per shard: doc_id, shard, shard_start, n_tokens, ids
    shards/       one row per shard: shard, first_token
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.llm.corpus import select_texts_by_id, count_text_bytes
from railmill.llm.tokens import broadcast_encoder
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources import files

DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_token bigint"
# Keeps the shards table under 2 MB. Larger corpora produce larger shards, which tasks stream.
MAX_SHARDS = 2**17


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_text_bytes: int = 16 * 2**20,
    stripe_bytes: int = 4 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each document, append ``end_id``, and publish the store to a new directory ``path``.

    Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped and the rest
    are deduplicated by id. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    docs = select_texts_by_id(docs)
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for rows, ids in encoder.value.encode(batch):
                offsets = ids.offsets.to_numpy().astype("int64")
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": rows["shard"],
                        "shard_start": tokens_written + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "ids": ids,
                    }
                )
                tokens_written += offsets[-1]

    n_shards = min(math.ceil(count_text_bytes(docs) / shard_text_bytes), MAX_SHARDS)
    encoded = (
        docs.repartitionByRange(max(n_shards, 1), "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_shard, DOCUMENTS_SCHEMA)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with files.publishing(spark, *files.split_path(path)) as staging_path:
        encoded.write.options(**orc_options).orc(
            f"{staging_path}/documents", compression="zstd"
        )
        shard_sizes = (
            _read_documents(spark, staging_path)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
        )
        first_token = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", first_token.alias("first_token")).write.orc(
            f"{staging_path}/shards"
        )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: FilterValues = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Token ids are never shuffled, and a list of ``doc_ids`` is pushed down to the ORC indexes.
    """
    shards = spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (F.col("first_token") + F.col("shard_start")).alias("start")
    documents = narrow(_read_documents(spark, path), doc_ids, "doc_id")
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(f"{path}/documents")
