"""Hash-partitioned n-gram count tables.

Documents are partitioned into *blocks* by id hash, and n-grams into *shards* by n-gram hash. Each
block explodes its texts into n-grams and pre-aggregates them before the shuffle, so even the most
frequent n-gram produces only one entry per block. The entries for each block and shard pair are
shuffled as one row with two packed columns, at about five bytes per entry. Rows hold fewer entries
as the corpus grows, so short rows are packed in bulk to keep the cost per entry bounded.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from railmill.llm.arrays import offsets_of, run_offsets, segment_sums, iter_text_slices
from railmill.llm.corpus import select_texts_by_id, count_text_bytes
from railmill.llm.words import ALPHANUMERIC, TextBatch, TokenizedBatch, salt_hashes

BLOCK_BYTES = 6 * 2**20
# Key bits beyond the bit length of the corpus size, so that at most one lookup in 2**24 hits a hash
# collision. Keys reach the full 64 bits at a terabyte.
SPARE_KEY_BITS = 24
# Compressing fewer values than this costs more than the bytes it saves.
MIN_COMPRESSION_SIZE = 128

# Prefix byte of an uncompressed row. No Zstandard frame starts with it.
_UNCOMPRESSED_MARKER = b"\0"


class Layout(NamedTuple):
    """Key hashing and sharding scheme for n-grams of up to ``order`` words."""

    order: int
    shards: int
    key_bits: int

    @classmethod
    def for_corpus(cls, order: int, corpus_bytes: int, block_bytes: int) -> "Layout":
        key_bits = min(max(corpus_bytes.bit_length() + SPARE_KEY_BITS, 52), 64)
        return cls(order, math.ceil(corpus_bytes / block_bytes) or 1, key_bits)

    def ngrams(
        self, texts: pa.ChunkedArray
    ) -> Iterator[tuple[TokenizedBatch, list[np.ndarray]]]:
        """Yield each slice's words and, per length, the key of the n-gram starting at each word."""
        shift = np.uint64(64 - self.key_bits)
        for text_slice in iter_text_slices(texts):
            words = TokenizedBatch(
                TextBatch(texts[text_slice], lower=True), ALPHANUMERIC
            )
            windows = words.growing_windows(self.order)
            yield words, [
                salt_hashes(hashes, [length]) >> shift for length, hashes in windows
            ]

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard. Shards are key ranges, so sorted keys are grouped by shard."""
        return (keys >> np.uint64(self.key_bits - 32)) * np.uint64(
            self.shards
        ) >> np.uint64(32)


class NgramCounts(NamedTuple):
    """An n-gram model: one row of ``keys`` and ``counts`` per ``shard``, plus the key layout."""

    table: DataFrame
    layout: Layout


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams of 1 to ``order`` words. N-grams never cross document boundaries."""
    docs = select_texts_by_id(docs)
    layout = Layout.for_corpus(order, count_text_bytes(docs), block_bytes)
    partial_counts = explode_ngrams(group_by_block(docs, layout.shards), layout)
    return NgramCounts(sum_counts(partial_counts), layout)


def group_by_block(docs: DataFrame, num_blocks: int) -> GroupedData:
    """Group documents into blocks by id hash alone, so a retried task sees the same documents."""
    block = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
    return docs.withColumn("block", block).groupBy("block")


def explode_ngrams(blocks: GroupedData, layout: Layout) -> DataFrame:
    """Return the sorted distinct ``keys`` and their ``counts`` for each ``block`` and ``shard``.

    ``words`` is the row's total unigram count.
    """

    def count_block(block: pa.Table) -> pa.Table:
        all_keys = []
        words_per_shard = np.zeros(layout.shards, np.int64)
        for words, keys in layout.ngrams(block["text"]):
            all_keys += complete_ngram_keys(words, keys)
            np.add.at(words_per_shard, layout.shard_of(keys[0]).view(np.int64), 1)
        all_keys = np.concatenate(all_keys)
        all_keys.sort()
        runs = run_offsets(all_keys)
        keys, counts = all_keys[runs[:-1]], np.diff(runs)
        shard_offsets = run_offsets(layout.shard_of(keys))
        shards = layout.shard_of(keys[shard_offsets[:-1]])
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shards)),
                "shard": shards.astype(np.int32),
                "words": words_per_shard[shards],
                "keys": packed_keys(keys, shard_offsets),
                "counts": packed(counts, shard_offsets),
            }
        )

    schema = "block int, shard int, words bigint, keys binary, counts binary"
    return blocks.applyInArrow(count_block, schema)


def sum_counts(partial_counts: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum counts per ``shard``, keeping n-grams that occur at least ``min_count`` times."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        (keys, _), (counts, _) = unpacked_keys(shard["keys"]), unpacked(shard["counts"])
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        runs = run_offsets(keys)
        counts = segment_sums(counts[sort_indices], runs)
        is_frequent = counts >= min_count
        row_offsets = offsets_of([is_frequent.sum()])
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "words": [shard["words"].to_numpy().sum()],
                "keys": packed_keys(keys[runs[:-1]][is_frequent], row_offsets),
                "counts": packed(counts[is_frequent], row_offsets),
            }
        )

    schema = "shard int, words bigint, keys binary, counts binary"
    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)


def complete_ngram_keys(
    words: TokenizedBatch, keys: list[np.ndarray]
) -> list[np.ndarray]:
    """For each length, return the keys of the n-grams that end within their document."""
    remaining = words.remaining()
    return [
        ngram_keys[remaining >= length] for length, ngram_keys in enumerate(keys, 1)
    ]


def packed(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each segment of 64-bit integers to one binary value, compressing long segments."""
    numbers, lengths = numbers.astype("<u8", copy=False), np.diff(offsets)
    should_compress = lengths >= MIN_COMPRESSION_SIZE
    byte_offsets = offsets_of(8 * lengths * ~should_compress)
    raw_values = numbers[np.repeat(~should_compress, lengths)]
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(raw_values),
    ]
    uncompressed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)

    compressor = zstandard.ZstdCompressor(level=1)
    segments = zip(
        offsets[:-1][should_compress], offsets[1:][should_compress], strict=True
    )
    frames = [_compress(numbers[start:end], compressor) for start, end in segments]
    rows = pc.binary_join_element_wise(_UNCOMPRESSED_MARKER, uncompressed, b"")
    return pc.replace_with_mask(rows, should_compress, pa.array(frames, pa.binary()))


def unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of :func:`packed` into the original numbers and offsets."""
    rows = column.cast(pa.large_binary()).combine_chunks()
    is_compressed = pc.invert(pc.starts_with(rows, _UNCOMPRESSED_MARKER))
    decompressed = pa.array(
        map(_decompress, rows.filter(is_compressed).to_pylist()), rows.type
    )
    rows = pc.replace_with_mask(
        pc.binary_replace_slice(rows, 0, 1, b""), is_compressed, decompressed
    )
    offsets = offsets_of(pc.binary_length(rows).to_numpy() // 8)
    return np.frombuffer(rows.buffers()[2], "<u8", offsets[-1]), offsets


def packed_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each segment of ascending keys and serialise it with :func:`packed`."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    segment_starts = offsets[offsets < len(keys)]
    deltas[segment_starts] = keys[segment_starts]
    return packed(deltas, offsets)


def unpacked_keys(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of :func:`packed_keys` into the original keys and offsets."""
    deltas, offsets = unpacked(column)
    # The cumulative sum may overflow, but the subtraction cancels the wraparound.
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _compress(numbers: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of the numbers separately into a single Zstandard frame."""
    stream = compressor.compressobj(size=numbers.nbytes)
    chunks = []
    for plane in numbers.view(np.uint8).reshape(-1, 8).T:
        chunks.append(stream.compress(plane.tobytes()))
        chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def _decompress(frame: bytes) -> bytes:
    return (
        np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(8, -1).T.tobytes()
    )
