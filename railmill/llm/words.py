"""Vectorised tokenisation and hashing of UTF-8 encoded text batches.

Hashes are 64-bit and deterministic across machines and runs.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from railmill.llm.arrays import offsets_of, segment_ids, concat_ranges, segment_sums

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the bytes that match a regex character class."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")
UTF8_CONTINUATION = build_byte_class(rb"[\x80-\xBF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def salt_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Mix a salt into each hash, so equal hashes with different salts no longer match."""
    return mix64(hashes + np.asarray(salt).astype(np.uint64) * _GOLDEN_GAMMA)


class TextBatch:
    """A batch of newline-terminated texts stored in a single byte buffer.

    Nulls are treated as empty strings. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"\n".join([*encoded, b""])
        self.raw = joined.lower() if lower else joined
        self.offsets = offsets_of([len(text) + 1 for text in encoded])

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes matching a :func:`build_byte_class` table."""
        return np.frombuffer(self.raw.translate(byte_class), bool)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions within each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def code_points(self, positions: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets within the texts indexed by ``text``."""
        skipped = np.flatnonzero(self.mask(UTF8_CONTINUATION))
        starts = self.offsets[text]
        return (
            positions
            - starts
            - (skipped.searchsorted(positions) - skipped.searchsorted(starts))
        )


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte blocks, each salted with the remaining byte count."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = concat_ranges(starts, block_counts, step=8)
    remaining_bytes = np.repeat(ends, block_counts) - block_starts
    values = (
        _read_uint64(raw, block_starts) & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return segment_sums(salt_hashes(values, remaining_bytes), offsets_of(block_counts))


def prefix_hashes(
    raw: bytes, starts: np.ndarray, ends: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield span indices and prefix hashes per length (max 8 bytes), skipping shorter spans."""
    first_blocks = _read_uint64(raw, starts)
    for length in lengths:
        spans = np.flatnonzero(ends - starts >= length)
        yield spans, salt_hashes(first_blocks[spans] & _PREFIX_MASKS[length], [-length])


def stem_hashes(
    raw: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    suffix_lengths: Iterable[int],
    min_stem: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield span indices and stem hashes per suffix length, for stems of ``min_stem`` or more bytes.

    A stem's hash is independent of the suffix length and is salted to differ from full-span hashes.
    """
    for suffix_length in suffix_lengths:
        spans = np.flatnonzero(ends - starts >= min_stem + suffix_length)
        yield spans, salt_hashes(
            hash_spans(raw, starts[spans], ends[spans] - suffix_length), [1]
        )


def _read_uint64(raw: bytes, positions: np.ndarray) -> np.ndarray:
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1)[positions]


class TokenizedBatch:
    """A text batch split into tokens, each a maximal run of bytes in ``byte_class``.

    The tokens of text ``n`` start at index ``offsets[n]``.
    """

    def __init__(self, texts: TextBatch, byte_class: bytes = NON_SPACE):
        boundaries = np.flatnonzero(np.diff(texts.mask(byte_class), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.text = segment_ids(self.offsets)
        self.hashes = hash_spans(texts.raw, self.starts, self.ends)

    def growing_windows(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n up to ``max_length`` with the hash of the n-gram starting at each token.

        A hash is valid only where :meth:`remaining` is at least n.
        """
        padded = np.concatenate([self.hashes, np.zeros(max_length, np.uint64)])
        hashes = np.zeros(len(self.hashes), np.uint64)
        for offset in range(max_length):
            hashes = hashes * _GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
            yield offset + 1, hashes

    def remaining(self) -> np.ndarray:
        """Return the token count from each token (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of each shingle of ``size`` tokens, in order.

        A non-empty text with fewer than ``size`` tokens produces a single shingle.
        """
        is_start = self.remaining() >= size
        short_text_hashes = np.zeros(len(is_start), np.uint64)
        for length, hashes in self.growing_windows(size):
            text_starts = self.offsets[:-1][self.counts == length]
            short_text_hashes[text_starts] = hashes[text_starts]
        hashes = np.where(is_start, hashes, short_text_hashes)
        is_start[self.offsets[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start), hashes[is_start]


class HashSet:
    """A sorted hash array with a prefilter on the leading bits that rejects most non-members."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        prefix_bits = min(len(sorted_hashes).bit_length() + 5, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``hashes`` and of their first occurrences in the set."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        set_indices = np.minimum(
            self.hashes.searchsorted(hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_match], set_indices[is_match]
