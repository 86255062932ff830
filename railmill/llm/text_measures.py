"""Compute the text statistics used for quality scoring in a single pass."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from railmill.llm.arrays import (
    occurrence_counts,
    apply_text_udf,
    segment_sums,
    to_struct,
)
from railmill.llm.words import (
    UTF8_CONTINUATION,
    HashSet,
    TextBatch,
    TokenizedBatch,
    build_byte_class,
    hash_spans,
    salt_hashes,
)

REPEAT_WINDOW = 8

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it was on as with be by are this at from have
    der die und den von das zu mit sich des auf für ist nicht im dem ein eine als
    de la le et les en un du une que pour est par dans qui pas sur au avec
    el y los del se las por su con no una para es al lo
"""

# Words are separated by ASCII whitespace. Non-ASCII characters count as letters.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_sentences": "words that end like a sentence",
    "n_letters": "letters",
    "n_capitals": "letters A to Z",
    "n_stutters": "punctuation marks and symbols that repeat the character before",
    "n_letterless_words": "words without a letter",
    "n_stop_words": "common function words",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}

_SYMBOL = build_byte_class(rb"[#*$%&|<>]")
_LETTER = build_byte_class(rb"[A-Za-z\xC0-\xFF]")
_CAPITAL = build_byte_class(rb"[A-Z]")
_PUNCTUATION = build_byte_class(rb"[!-/:-@\[-`{-~]")
_TERMINAL_PUNCTUATION = np.frombuffer(build_byte_class(rb"""[.!?"']"""), bool)
_STOP_WORD_HASHES = HashSet(
    np.unique(TokenizedBatch(TextBatch(pa.array([STOP_WORDS]))).hashes)
)


def text_measures() -> Column:
    """Return a struct of the ``MEASURES`` for ``text``; all are 0 for null, empty or blank text."""
    return apply_text_udf(measure, ", ".join(f"{name} bigint" for name in MEASURES))


def measure(batch: pa.Array) -> pa.StructArray:
    texts = TextBatch(batch)
    words = TokenizedBatch(texts)
    data = np.frombuffer(texts.raw, np.uint8)
    is_letter = texts.mask(_LETTER)
    ends_sentence = _TERMINAL_PUNCTUATION[data[words.ends - 1]]

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.offsets[:-1], dtype=np.int64)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.offsets)

    measures = {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.ends - words.starts)
        - count_bytes(texts.mask(UTF8_CONTINUATION)),
        "n_symbols": count_bytes(texts.mask(_SYMBOL)),
        "n_repeat_words": sum_per_text(_repeated_window_mask(words)),
        "n_sentences": sum_per_text(ends_sentence),
        "n_letters": count_bytes(is_letter),
        "n_capitals": count_bytes(texts.mask(_CAPITAL)),
        "n_stutters": count_bytes(
            texts.mask(_PUNCTUATION) & (data == np.roll(data, 1))
        ),
        "n_letterless_words": sum_per_text(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "n_stop_words": texts.count(
            words.starts[_STOP_WORD_HASHES.find(words.hashes)[0]]
        ),
        **_line_measures(texts, words, ends_sentence),
        **_vocabulary_measures(words),
    }
    return to_struct(**{name: measures[name] for name in MEASURES})


def _repeated_window_mask(words: TokenizedBatch) -> np.ndarray:
    starts, hashes = words.shingles(REPEAT_WINDOW)
    repeated_starts = starts[
        occurrence_counts(salt_hashes(hashes, words.text[starts])) > 1
    ]
    mask = np.zeros(len(words.text), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _line_measures(
    texts: TextBatch, words: TokenizedBatch, ends_sentence: np.ndarray
) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(texts.raw, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    cumulative_words = words.starts.searchsorted(ends)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    starts = starts[has_words]
    ends = ends[has_words]
    last_word_idx = cumulative_words[has_words] - 1
    line_hashes = salt_hashes(
        hash_spans(texts.raw, starts, ends), words.text[last_word_idx]
    )
    unique_idx = np.sort(np.unique(line_hashes, return_index=True)[1])
    return {
        "n_lines": texts.count(starts),
        "n_dup_lines": texts.count(starts) - texts.count(starts[unique_idx]),
        "n_closed_lines": texts.count(starts[ends_sentence[last_word_idx]]),
    }


def _vocabulary_measures(words: TokenizedBatch) -> dict[str, np.ndarray]:
    frequencies = occurrence_counts(salt_hashes(words.hashes, words.text))
    max_frequency = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_frequency, words.text, frequencies)
    n_distinct = np.rint(
        np.bincount(words.text, 1 / frequencies, len(words.counts))
    ).astype(np.int64)
    return {"n_distinct_words": n_distinct, "n_top_word": max_frequency}
