"""Vectorised word and shingle hashing over batches of UTF-8 texts.

Texts stay in the byte buffer that Arrow hands over; words are found with one
table lookup per byte and hashed with a prefix-sum polynomial, so the cost per
byte is a few numpy passes whatever the number of documents. Both word rules
used here treat every non-ASCII character alike, so working on bytes gives the
same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = 0xD6E8FEB86659FD93

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Words are runs of bytes other than space and the control characters 9-13.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Words are runs of digits, lower-case ASCII letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, grown by doubling and kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(1 << 16, 1 << (size - 1).bit_length()), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    v = values ^ (values >> np.uint64(33))
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v


def text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``max_bytes``.

    Yields (index of the first text, bytes, text borders). A null counts as an
    empty text. A text above ``max_bytes`` comes alone.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    borders = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[borders[first]:borders[last]], borders[first:last + 1] - borders[first]
        first = last


def find_words(data: np.ndarray, borders: np.ndarray, rule: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word.

    ``data`` is lower-cased already where the rule asks for it. The third array
    has one entry more than there are texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = rule[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # Two texts touch in the buffer: a word never runs over their border.
    touching = borders[1:-1]
    touching = touching[(touching > 0) & (touching < len(data))]
    touching = touching[inside[touching] & inside[touching + 1]]
    opens[touching] = True
    closes[touching] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, borders)


def hash_ranges(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``starts`` to each of several ``ends``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    # Dividing by the power of the start makes the hash independent of the place.
    scale = _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return [mix((sums[end] - sums[starts]) * scale) for end in ends]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    return hash_ranges(data, starts, ends)[0]


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words (by first word)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k, power in enumerate(_power_table(_WORD_BASE, width + 1)[1:]):
        total += words[k:k + count] * power
    return mix(total)


def shingle_sets(data: np.ndarray, borders: np.ndarray, rule: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words, but not none, has its whole word
    sequence as its only shingle.
    """
    starts, ends, first = find_words(data, borders, rule)
    words = hash_words(data, starts, ends)
    runs = hash_runs(words, width)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            values = np.sort(runs[a:b - width + 1])
            out.append(values[np.concatenate(([True], values[1:] != values[:-1]))])
        elif b > a:
            out.append(hash_runs(words[a:b], b - a))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
