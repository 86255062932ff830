"""Encode texts with a byte-level BPE tokenizer, caching the token ids of each word."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from railmill.llm.arrays import broadcast, offsets_of, concat_ranges, iter_text_slices
from railmill.llm.words import TextBatch, build_byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_WORDS = 800_000
MAX_CACHED_WORD_BYTES = 40
SLICE_BYTES = 4 * 2**20
WORDS_PER_CALL = 32

_PUNCTUATION = build_byte_class(rb"[.,;:!?)#*$%&]")
_LETTER = build_byte_class(rb"[A-Za-z]")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Broadcast:
    """Broadcast an :class:`Encoder` to the executors; its size scales with the vocabulary.

    ``tokenizer_file`` defaults to the 50k byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    return broadcast(spark, Encoder(Tokenizer.from_file(os.fspath(path)), end_id))


class Encoder:
    """Encode text like ``tokenizer.encode(text, add_special_tokens=False)`` and append ``end_id``.

    A byte-level tokenizer never merges a letter with following punctuation, or non-whitespace with
    following whitespace. Texts are split into words at these boundaries, and the token ids of
    frequent words are cached.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        _require_word_boundaries(json.loads(tokenizer.to_str()))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        # Cache entry 0, the empty string, is the end-of-text sentinel.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[end_id]], pa.list_(pa.int32()))
        self._uses = np.zeros(1, np.int64)

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices with the token ids of their ``text``; null is treated as empty."""
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            yield batch[row_slice], self._encode(TextBatch(batch["text"][row_slice]))

    def _encode(self, texts: TextBatch) -> pa.ListArray:
        boundaries = _find_word_boundaries(texts)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.raw)]
        cache_idx = self._look_up(
            pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        )
        first_word_idx = boundaries.searchsorted(texts.offsets)
        cache_idx[first_word_idx[1:] - 1] = 0

        cache_offsets = self._ids.offsets.to_numpy()
        lengths = np.diff(cache_offsets)[cache_idx]
        ids = self._ids.values.to_numpy()[
            concat_ranges(cache_offsets[cache_idx], lengths)
        ]
        self._forget_rare_words()
        return pa.ListArray.from_arrays(
            pa.array(offsets_of(lengths)[first_word_idx], pa.int32()), ids
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any missing words."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        codes = encoded.indices.to_numpy().astype(np.int64)
        # Probe with the larger side to keep the hash table small.
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)

        new_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._uses = np.append(self._uses, np.zeros(len(new_words), np.int64))
        self._uses[cache_idx] += np.bincount(codes)
        return cache_idx[codes]

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, batching words into one call where they cannot merge."""
        bounds = _get_word_offsets(words)
        raw = words.buffers()[2][bounds[0] : bounds[-1]].to_pybytes()
        bounds = bounds - bounds[0]
        is_chunk_boundary = ~_token_boundary_mask(raw)[bounds]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        chunk_ranges = pairwise(bounds[is_chunk_boundary].tolist())
        chunks = ([raw[start:end].decode()] for start, end in chunk_ranges)
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode(chunk)[0].ids for chunk in chunks), np.int32
        )
        offsets = offsets_of(self._token_bytes[ids]).searchsorted(bounds)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _forget_rare_words(self) -> None:
        sizes = np.diff(_get_word_offsets(self._words))
        if (
            len(sizes) <= MAX_REMEMBERED_WORDS
            and sizes.sum() <= MAX_REMEMBERED_WORDS * 32
        ):
            return
        priority = np.where(sizes <= MAX_CACHED_WORD_BYTES, self._uses, 0)
        top_idx = np.argsort(-priority)[: MAX_REMEMBERED_WORDS * 3 // 4]
        keep_mask = np.zeros(len(priority), bool)
        keep_mask[top_idx], keep_mask[0] = priority[top_idx] > 0, True
        self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
            keep_mask
        )
        self._uses = self._uses[keep_mask]


def _get_word_offsets(words: pa.Array) -> np.ndarray:
    return np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]


def _token_boundary_mask(raw: bytes) -> np.ndarray:
    """Return a mask of byte offsets that are guaranteed token boundaries; false at both ends."""
    data = np.frombuffer(raw, np.uint8)
    is_letter, is_punct = (
        np.frombuffer(raw.translate(table), bool) for table in (_LETTER, _PUNCTUATION)
    )
    # Visible ASCII characters and code points U+00C0 to U+07FF are never whitespace.
    ends_non_space = (data > 0x20) & (data < 0x7F)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
        | is_letter[:-1] & is_punct[1:]
    )
    return is_boundary


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return the offsets of words that can be encoded independently.

    The newline terminating each text counts as a separate word.
    """
    is_boundary = _token_boundary_mask(texts.raw)
    is_boundary[texts.offsets] = is_boundary[texts.offsets[1:] - 1] = True
    return np.flatnonzero(is_boundary)


def _require_word_boundaries(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    has_cross_word_tokens = any(
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or _token_boundary_mask(token["content"].encode()).any()
        for token in config["added_tokens"]
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_cross_word_tokens
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without a normaliser or a prefix space"
        )
