"""Find and remove benchmark passages in training documents.

The benchmark's word n-gram hashes are broadcast, so documents are scanned without a shuffle.
Each hash match is then verified word for word to rule out collisions.
"""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railmill.llm.arrays import (
    broadcast,
    offsets_of,
    apply_text_udf,
    to_list_array,
    to_struct,
)
from railmill.llm.spans import merge_spans, replace_spans, with_text
from railmill.llm.words import ALPHANUMERIC, HashSet, TextBatch, TokenizedBatch
from railmill.sources.scratch import materialise

WINDOW_WORDS = 13
MIN_HIT_SHARE = 0.05
MAX_BROADCAST_TEXT_BYTES = 16 * 2**20

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_HITS_SCHEMA = f"n_words bigint, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
_NUM_BUCKETS = 2**16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_share: float = MIN_HIT_SHARE,
    max_broadcast_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Measure each row's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the entire
    item if it is shorter. A document word is a hit if it falls within a matching window. A document
    is contaminated if it has hits and they cover at least ``min_hit_share`` of its words.
    ``item_ids`` are sorted strings, and ``spans`` are the matched code point ranges, end exclusive.

    Null or empty text has no words in either input. Items are deduplicated, and an item with a null
    id produces hits but is omitted from ``item_ids``. A benchmark with more text than
    ``max_broadcast_text_bytes`` is broadcast in chunks, at the cost of one scan per chunk.
    """
    docs = docs.select("doc_id", "text")
    hits_df = _with_hits(docs, benchmark, window_words, max_broadcast_text_bytes)
    contaminated = _is_contaminated(min_hit_share).alias("contaminated")
    return hits_df.select(
        "row.doc_id", "n_words", "n_hit", "item_ids", "spans", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_share: float = MIN_HIT_SHARE,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, returning the rest unchanged."""
    hits_df = _with_hits(docs, benchmark, window_words, MAX_BROADCAST_TEXT_BYTES)
    return hits_df.filter(~_is_contaminated(min_hit_share)).select("row.*")


def redact_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    marker: str = "",
) -> DataFrame:
    """Replace each span found by :func:`find_contamination` with ``marker``, keeping all rows."""
    hits_df = _with_hits(docs, benchmark, window_words, MAX_BROADCAST_TEXT_BYTES)
    return with_text(hits_df, replace_spans(F.col("row.text"), F.col("spans"), marker))


def _is_contaminated(min_hit_share: float) -> Column:
    threshold = Fraction(str(min_hit_share))
    n_hit = F.col("n_hit")
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its hits merged across benchmark chunks."""
    first_chunk, *other_chunks = _split_benchmark(benchmark, max_bytes)
    df = docs.select(
        F.struct("*").alias("row"),
        F.array(_find_hits(first_chunk, window_words)).alias("by"),
    )
    for chunk in other_chunks:
        # Materialise between scans so that a task never holds more than one chunk.
        df = materialise(df).withColumn("text", F.col("row.text"))
        df = df.select(
            "row", F.array_append("by", _find_hits(chunk, window_words)).alias("by")
        )
    n_hit = F.aggregate(
        merge_spans(F.flatten("by.word_spans")),
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return df.select(
        "row",
        F.col("by")[0]["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("by.item_ids"))).alias("item_ids"),
        merge_spans(F.flatten("by.spans")).alias("spans"),
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the distinct items into chunks that exceed ``max_bytes`` by at most one hash bucket."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct().withColumn(
        "lot", F.pmod(F.xxhash64("item_id", "text"), F.lit(_NUM_BUCKETS))
    )
    buckets = items.groupBy("lot").agg(
        F.sum(F.octet_length("text") + 16).alias("bytes")
    )
    chunk_id = F.floor(F.sum("bytes").over(Window.orderBy("lot")) / max_bytes)
    bounds = (
        buckets.withColumn("part", chunk_id)
        .groupBy("part")
        .agg(F.min("lot"), F.max("lot"))
        .collect()
    )
    return [
        items.filter(F.col("lot").between(low, high)) for _, low, high in bounds
    ] or [items]


def _find_hits(items: DataFrame, window_words: int) -> Column:
    broadcast_index = broadcast(
        items.sparkSession, _WindowIndex(items.toArrow(), window_words)
    )
    return apply_text_udf(lambda texts: broadcast_index.value.hits(texts), _HITS_SCHEMA)


class _WindowIndex:
    """Index of benchmark windows sorted by hash, with their text for verifying matches."""

    def __init__(self, items: pa.Table, size: int):
        texts = TextBatch(items["text"], lower=True)
        words = TokenizedBatch(texts, ALPHANUMERIC)
        starts, hashes = words.shingles(size)
        order = np.argsort(hashes)
        starts = starts[order]
        lengths = np.minimum(words.remaining()[starts], size)
        byte_offsets = offsets_of(words.ends - words.starts + 1).astype(np.int32)

        self.set = HashSet(hashes[order])
        self.lengths = set(np.unique(lengths).tolist())
        self.spelling = _join_words(texts, words, slice(None))
        self.begins = byte_offsets[starts]
        self.ends = byte_offsets[starts + lengths] - 1
        self.item = words.text[starts].astype(np.int32)
        self.item_ids = items["item_id"].to_pylist()

    def hits(self, batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch, lower=True)
        words = TokenizedBatch(texts, ALPHANUMERIC)
        remaining = words.remaining()
        is_hit = np.zeros(len(remaining), bool)
        items_by_doc = defaultdict(set)
        for length, hashes in words.growing_windows(max(self.lengths, default=0)):
            if length not in self.lengths:
                continue
            for first, hash_idx in zip(*self.set.find(hashes), strict=True):
                window = slice(first, first + length)
                matched_ids = self._holders(hash_idx, _join_words(texts, words, window))
                if matched_ids and remaining[first] >= length:
                    is_hit[window] = True
                    items_by_doc[words.text[first]] |= matched_ids - {None}

        span_continues = is_hit & np.append(is_hit[1:], False) & (remaining > 1)
        first = np.flatnonzero(is_hit & ~np.roll(span_continues, 1))
        last = np.flatnonzero(is_hit & ~span_continues)
        doc_idx = words.text[first]
        offsets = first.searchsorted(words.offsets)
        word_spans = to_struct(
            start=first - words.offsets[doc_idx], end=last + 1 - words.offsets[doc_idx]
        )
        code_point_spans = to_struct(
            start=texts.code_points(words.starts[first], doc_idx),
            end=texts.code_points(words.ends[last], doc_idx),
        )
        return to_struct(
            n_words=words.counts,
            item_ids=pa.array(
                [list(items_by_doc[i]) for i in range(len(batch))],
                pa.list_(pa.string()),
            ),
            word_spans=to_list_array(word_spans, offsets),
            spans=to_list_array(code_point_spans, offsets),
        )

    def _holders(self, hash_idx: int, window_text: bytes) -> set[str | None]:
        """Return ids of items with a window matching the hash at ``hash_idx`` and the text."""
        hashes = self.set.hashes
        return {
            self.item_ids[self.item[window_idx]]
            for window_idx in range(
                hash_idx, hashes.searchsorted(hashes[hash_idx], "right")
            )
            if self.spelling[self.begins[window_idx] : self.ends[window_idx]]
            == window_text
        }


def _join_words(texts: TextBatch, words: TokenizedBatch, word_slice: slice) -> bytes:
    bounds = zip(
        words.starts[word_slice].tolist(), words.ends[word_slice].tolist(), strict=True
    )
    return b" ".join([texts.raw[start:end] for start, end in bounds])
