"""Word and shingle hashes of whole text columns, computed on Arrow buffers.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A``-``Z`` count as ``a``-``z``. A word's 64-bit
hash is a polynomial over its bytes, so one pass of array operations over the
UTF-8 buffer hashes every word of a batch. Buffers are worked through in
pieces of about a megabyte; the memory beyond a document's own text is its
word hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
WORDS_PER_SHINGLE = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_SEPARATORS = np.array([9, 10, 11, 12, 13, 32])

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[0] = 255  # a NUL is part of a word; 255 occurs in no UTF-8 text
_FOLD[_SEPARATORS] = 0
_BYTE_VALUES[0] = 0

#: The same, but ASCII punctuation separates words too.
_PLAIN = _FOLD.copy()
_PLAIN[[c for c in range(1, 128) if not chr(c).isalnum()]] = 0


def _powers(base: int, count: int) -> np.ndarray:
    out = np.empty(count, dtype=np.uint64)
    out[0] = 1
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the polynomial's base and of its inverse, made when first needed."""

    up = _powers(_STEP, 1)
    down = _powers(pow(_STEP, -1, 2**64), 1)

    @classmethod
    def of(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            size = max(count, PIECE_BYTES * 2)
            cls.up, cls.down = _powers(_STEP, size), _powers(pow(_STEP, -1, 2**64), size)
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_piece(data: np.ndarray, breaks: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one piece of text.

    ``breaks`` are positions at which a new document begins.
    """
    folded = fold[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[folded] * up[: len(data)], out=sums[1:])
    # separators add nothing, so a word's sum may run up to the next word's start
    ends = np.append(starts[1:], len(data))
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _cut(data: np.ndarray, at: int, start: int, end: int) -> int:
    """The last separator before ``at``, or else the next one after it."""
    back = np.flatnonzero(_FOLD[data[max(start, at - 4096):at]] == 0)
    if len(back):
        return max(start, at - 4096) + int(back[-1]) + 1
    while at < end:
        ahead = np.flatnonzero(_FOLD[data[at:min(end, at + PIECE_BYTES)]] == 0)
        if len(ahead):
            return at + int(ahead[0]) + 1
        at = min(end, at + PIECE_BYTES)
    return end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8), places


def located_words(column: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, where each text's words begin, and byte positions.

    The second array has one more entry than there are texts. ``plain`` makes
    ASCII punctuation separate words like white space.
    """
    data, places = text_buffers(column)
    fold = _PLAIN if plain else _FOLD
    hashes, positions = [], []
    at, end = int(places[0]), int(places[-1])
    while at < end:
        stop = end if end - at <= PIECE_BYTES else _cut(data, at + PIECE_BYTES, at, end)
        inner = places[np.searchsorted(places, at):np.searchsorted(places, stop)]
        found, starts = _hash_piece(data[at:stop], inner - at, fold)
        hashes.append(found)
        positions.append(starts + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(places), dtype=np.int64), np.empty(0, np.int64)
    starts = np.concatenate(positions)
    return np.concatenate(hashes), np.searchsorted(starts, places), starts


def word_hashes(column: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and where each text's words begin."""
    words, bounds, _ = located_words(column, plain)
    return words, bounds


def stem_hashes(column: pa.Array, starts: np.ndarray, length: int = 5) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word found by ``located_words(column, plain=True)``."""
    data, _ = text_buffers(column)
    total, inside = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
    for j in range(length):
        letters = _PLAIN[data[np.minimum(starts + j, len(data) - 1)]] * (starts + j < len(data))
        inside &= letters != 0
        total = total * np.uint64(257) + letters * inside
    return mix(total + np.uint64(length))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for j in range(length):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[j:j + count]
    return mix(total + np.uint64(length))


def shingles_of(column: pa.Array, length: int = WORDS_PER_SHINGLE, plain: bool = False) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer words than a shingle has its whole sequence as its only
    one; a text without words has none.
    """
    words, bounds = word_hashes(column, plain)
    runs = sequence_hashes(words, length)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= length:
            found = np.sort(runs[start:end - length + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            yield sequence_hashes(words[start:end], int(end - start)) if end > start else np.empty(0, np.uint64)


def digest(values: np.ndarray) -> bytes:
    """A 16-byte name of a sorted set of hashes."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def shared_count(left: np.ndarray, right: np.ndarray) -> int:
    """Number of values that two sorted sets have in common."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return 0
    at = np.searchsorted(right, left)
    at[at == len(right)] = 0
    return int(np.count_nonzero(right[at] == left))
