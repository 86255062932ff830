"""Pack documents into fixed-capacity training sequences with little padding.

Only the histogram of chunk lengths is collected to the driver. The resulting plan gives each length
an ordered list of slots, and each chunk is assigned a slot by its rank among chunks of that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railmill.llm.arrays import (
    broadcast,
    from_list_array,
    offsets_of,
    segment_ids,
    to_struct,
)
from railmill.llm.corpus import select_texts_by_id
from railmill.llm.packing_plan import Pattern, plan_patterns
from railmill.llm.tokens import broadcast_encoder
from railmill.sources.scratch import materialise

CAPACITY = 1024
CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and pack them with :func:`assign_sequences`."""
    return assign_sequences(
        chunk_documents(docs, tokenizer_file, eos_id, capacity), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``piece`` is the zero-based chunk index, ``start`` is the token offset in the document, and
    ``ids`` holds little-endian unsigned 32-bit token ids. Each document ends with ``eos_id``. It is
    split only if it exceeds ``capacity``, and every chunk after its first is full. A null or empty
    text yields just ``eos_id``. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids in encoder.value.encode(batch):
                yield _build_chunk_batch(rows["doc_id"], token_ids, capacity)

    return select_texts_by_id(docs).mapInArrow(chunk_batches, CHUNKS_SCHEMA)


def assign_sequences(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps.

    Sequence ids start at 0. Chunks of equal length are interchangeable, so their slots depend on
    the input order. A null length, or one outside 1 to ``capacity``, raises an error. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    # Lengths are skewed (half of all chunks may be full), so avoid ranking a length in one task.
    # Each partition numbers its own chunks and adds the count of that length in earlier partitions.
    numbered = materialise(
        chunks.select(F.struct("*").alias("row"), "length")
        .sortWithinPartitions("length")
        .withColumns(
            {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    counts = dict(
        numbered.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    placement_table = broadcast(
        chunks.sparkSession, _PlacementTable(plan_patterns(histogram))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        return placement_table.value.of(length.to_numpy(), rank.to_numpy())

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    rank_offsets = (
        numbered.groupBy("length", "part")
        .agg(F.count("*").alias("count"), F.min("number").alias("first"))
        .select("length", "part", (preceding_count - F.col("first")).alias("shift"))
    )
    # The rank offset table grows with the number of partitions, so it is not broadcast.
    assigned = numbered.join(
        rank_offsets.hint("shuffle_hash"), ["length", "part"]
    ).select(
        "row", lookup_slot("length", F.col("number") + F.col("shift")).alias("place")
    )
    row = F.col("row").withField("sequence_id", F.col("place.sequence_id"))
    row = row.withField("offset", F.col("place.offset"))
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = from_list_array(encoded)
    first_chunk = offsets_of(-(-np.diff(doc_offsets) // capacity))
    doc_index = segment_ids(first_chunk)
    chunk_index = np.arange(len(doc_index))
    chunk_ends = doc_offsets[doc_index + 1] - capacity * (
        first_chunk[doc_index + 1] - 1 - chunk_index
    )
    chunk_offsets = np.append(0, chunk_ends)
    buffers = [
        None,
        pa.py_buffer((4 * chunk_offsets).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": (chunk_index - first_chunk[doc_index]).astype(np.int32),
            "start": chunk_offsets[:-1] - doc_offsets[doc_index],
            "length": np.diff(chunk_offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


class _PlacementTable:
    """Slot lookup table with one row per pattern and length; its size is bounded by capacity."""

    def __init__(self, plan: Counter[Pattern]):
        rows, sequence_id = [], 0
        for pattern, pattern_count in sorted(plan.items()):
            offset = 0
            for length, group in groupby(pattern):
                chunks_per_sequence = len(list(group))
                rows.append(
                    (
                        length,
                        sequence_id,
                        offset,
                        chunks_per_sequence,
                        chunks_per_sequence * pattern_count,
                    )
                )
                offset += chunks_per_sequence * length
            sequence_id += pattern_count
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.sequence, self.offset, self.each, chunk_counts = (
            table.T.copy()
        )
        self.first_place = offsets_of(chunk_counts)

    def of(self, length: np.ndarray, rank: np.ndarray) -> pa.StructArray:
        slot = self.first_place[self.length.searchsorted(length)] + rank
        row = self.first_place.searchsorted(slot, "right") - 1
        sequence_index, chunk_index = np.divmod(
            slot - self.first_place[row], self.each[row]
        )
        return to_struct(
            sequence_id=self.sequence[row] + sequence_index,
            offset=self.offset[row] + chunk_index * length,
        )
