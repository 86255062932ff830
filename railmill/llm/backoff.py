"""Score documents with stupid backoff (Brants et al., "Large Language Models in MT", 2007).

A word's score is its n-gram count divided by the count of that n-gram's context. An unseen n-gram
scores ``backoff`` times the score with one less word of context. Words at the start of a text use
whatever context is available, and an out-of-vocabulary word scores ``backoff`` times as much as a
word seen once.

Exploded n-grams are joined to the count table by shard, the counts are joined back by block, and
log scores are summed per document. The count table is never broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from railmill.llm.arrays import occurrence_counts, offsets_of, run_offsets, segment_sums
from railmill.llm.corpus import select_texts_by_id, count_text_bytes
from railmill.llm.ngram_counts import (
    BLOCK_BYTES,
    Layout,
    NgramCounts,
    explode_ngrams,
    group_by_block,
    packed,
    sum_counts,
    unpacked,
    unpacked_keys,
    complete_ngram_keys,
)
from railmill.llm.words import TokenizedBatch, salt_hashes

BACKOFF = 0.4


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` per ``doc_id``.

    ``model`` is the output of :func:`railmill.llm.ngram_counts.count_ngrams` on any corpus. Words
    are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Null or empty text
    gets a score of 0 and a null perplexity. An empty model behaves like a one-word corpus that
    matches no document. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = select_texts_by_id(docs)
    blocks = group_by_block(docs, math.ceil(count_text_bytes(docs) / block_bytes) or 1)
    return _compute_scores(
        blocks, explode_ngrams(blocks, model.layout), model, backoff, held_out=False
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`score_documents`, but score each document against a model of all the others.

    A model trained on the document itself would contain all of its n-grams and never back off.
    """
    docs = select_texts_by_id(docs)
    layout = Layout.for_corpus(order, count_text_bytes(docs), block_bytes)
    blocks = group_by_block(docs, layout.shards)
    exploded = explode_ngrams(blocks, layout)
    # Prune singleton n-grams: they are unseen once the only document containing them is held out.
    model = NgramCounts(sum_counts(exploded, min_count=2), layout)
    return _compute_scores(blocks, exploded, model, backoff, held_out=True)


def _compute_scores(
    blocks: GroupedData,
    exploded: DataFrame,
    model: NgramCounts,
    backoff: float,
    held_out: bool,
) -> DataFrame:
    layout = model.layout
    block_counts = (
        exploded.groupBy("shard")
        .cogroup(model.table.groupBy("shard"))
        .applyInArrow(_join_counts, "block int, shard int, counts binary")
    )
    corpus_words = model.table.agg(F.coalesce(F.sum("words"), F.lit(0))).scalar()
    block_counts = block_counts.withColumn("corpus_words", corpus_words)
    scores = blocks.cogroup(block_counts.groupBy("block")).applyInArrow(
        lambda block, counts: _score_block(block, counts, layout, backoff, held_out),
        "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double",
    )
    return scores.withColumn(
        "perplexity", 10 ** -F.try_divide("log10_score", "n_words")
    )


def _join_counts(exploded: pa.Table, shard: pa.Table) -> pa.Table:
    """Left-join each block's n-grams to their corpus counts on sorted keys, defaulting to 0."""
    (keys, _), (counts, _) = unpacked_keys(shard["keys"]), unpacked(shard["counts"])
    keys = np.append(keys, np.uint64(2**64 - 1))
    counts = np.append(counts, np.uint64(0))
    lookup_keys, offsets = unpacked_keys(exploded["keys"])
    indices = keys.searchsorted(lookup_keys)
    joined_counts = packed(counts[indices] * (keys[indices] == lookup_keys), offsets)
    return exploded.select(["block", "shard"]).append_column("counts", joined_counts)


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    layout: Layout,
    backoff: float,
    held_out: bool,
) -> pa.Table:
    # Counts arrive in the order of the block's sorted distinct keys, so recompute those keys.
    key_arrays = [
        arr
        for batch in layout.ngrams(block["text"])
        for arr in complete_ngram_keys(*batch)
    ]
    offsets = offsets_of(list(map(len, key_arrays)))
    keys = np.concatenate(key_arrays)
    del key_arrays
    sort_order = np.argsort(keys)
    counts = np.zeros(len(keys), np.int64)
    corpus_words = 0
    if len(keys):
        keys.sort()
        key_counts, _ = unpacked(block_counts.sort_by("shard")["counts"])
        counts[sort_order] = np.repeat(key_counts, np.diff(run_offsets(keys)))
        corpus_words = block_counts["corpus_words"][0].as_py()

    counts = iter(np.split(counts, offsets[1:-1]))
    results = []
    for words, keys in layout.ngrams(block["text"]):
        remaining = words.remaining()
        counts_by_length = np.zeros((layout.order, len(remaining)), np.int64)
        for length, ngram_keys in enumerate(keys, 1):
            is_complete = remaining >= length
            held_out_counts = (
                occurrence_counts(
                    salt_hashes(ngram_keys[is_complete], words.text[is_complete])
                )
                if held_out
                else 0
            )
            counts_by_length[length - 1, is_complete] = np.maximum(
                next(counts) - held_out_counts, 0
            )
        total_words = np.maximum(corpus_words - held_out * words.counts, 1)
        scores = _score_words(words, counts_by_length, total_words[words.text], backoff)
        results.append(
            {
                "n_words": words.counts,
                "n_unknown": segment_sums(counts_by_length[0] == 0, words.offsets),
                "log10_score": 1.0
                * np.bincount(words.text, np.log10(scores), len(words.counts)),
            }
        )
    return pa.concat_tables(map(pa.table, results)).add_column(
        0, "doc_id", block["doc_id"]
    )


def _score_words(
    words: TokenizedBatch, counts: np.ndarray, total_words: np.ndarray, backoff: float
) -> np.ndarray:
    """Score each word. ``counts[n - 1][i]`` is the count of the n-gram starting at word ``i``."""
    scores = np.where(counts[0] > 0, counts[0], backoff) / total_words
    remaining = words.remaining()
    for context_len in range(1, len(counts)):
        first = np.flatnonzero(remaining > context_len)
        ngram_counts = counts[context_len, first]
        context_counts = counts[context_len - 1, first]
        last = first + context_len
        relative_freqs = ngram_counts / np.maximum(context_counts, 1)
        scores[last] = np.where(
            ngram_counts > 0, relative_freqs, backoff * scores[last]
        )
    return scores
