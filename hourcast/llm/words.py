"""Hash the words of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; temporary arrays take about 40 times as much.
WINDOW = 1 << 20

#: Letters, digits and all bytes of non-ASCII characters belong to words; A-Z counts as a-z.
_LETTER = np.array([c if c >= 128 or chr(c).isalnum() else 0 for c in range(256)], dtype=np.uint8)
_LETTER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE, WINDOW + 1), _powers(_INVERSE, WINDOW + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column as one array, and where each text begins and the last one ends; null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a column into stretches of about ``most`` bytes, a longer text being a stretch of its own; at least one."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    start = 0
    while start < len(texts) or not start:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def _windows(letters: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes between words into windows; a longer word is cut, alike in every text."""
    start = 0
    while start < len(letters):
        stop = min(start + WINDOW, len(letters))
        if stop < len(letters):
            gaps = np.flatnonzero(letters[start:stop] == 0)
            stop = start + int(gaps[-1]) + 1 if len(gaps) else stop
        yield start, stop
        start = stop


def hash_words(texts: pa.Array, last: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and where each text's words begin and the last ones end.

    Only the ``last`` bytes of each word are hashed; all, if not given.

    A word's hash is a polynomial in its bytes.  Running sums of the bytes
    times the powers of a base give it for every word by one subtraction.
    """
    data, offsets = text_bytes(texts)
    # One gap after each text keeps the last word of one apart from the first word of the next.
    letters = np.insert(_LETTER[data], offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for begin, end in _windows(letters):
        part = letters[begin:end]
        inside = np.concatenate(([False], part != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, stop = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        tail = np.maximum(first, stop - last)
        hashes.append(mixed((sums[stop] - sums[tail]) * _INVERSES[tail]))
        starts.append(first + begin)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
