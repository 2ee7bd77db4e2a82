"""Vectorised hashes of words, word windows and byte windows of one text.

A text is handled as UTF-8 bytes. Prefix sums of ``byte * BASE**position`` (modulo 2**64)
give the hash of any span in constant time: the difference of two prefix values, scaled back
by the inverse power of the span's start. Every function returns NumPy arrays.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {BASE: np.ones(1, dtype=np.uint64), INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; the table grows by doubling and is kept."""
    table = _powers[base]
    while len(table) < n:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that order and remainder look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(text: str | None, lower: bool = False) -> np.ndarray:
    """UTF-8 bytes of a text (none for null); ``lower`` folds A to Z only."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return LOWER[data] if lower else data


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """One more entry than ``values``; entry i covers the first i values."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal contents give equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where words start and end."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SEPARATOR[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word of a text, in order."""
    starts, ends = word_spans(data)
    return span_hashes(prefix_sums(data), starts, ends)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive values (bytes or word hashes)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    prefix = prefix_sums(values)
    return mix((prefix[size:] - prefix[:n]) * powers(INVERSE, n))


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values, from running minima of fixed blocks."""
    n = len(values) - span + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // span) * span, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[span - 1:span - 1 + n])


def anchors(values: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest value of some ``span`` consecutive ones.

    Every run of ``span`` values has one at least, and equal runs have theirs at equal offsets.
    """
    least = sliding_min(values, span)
    if not len(least):
        return np.zeros(0, dtype=np.int64)
    edge = np.zeros(span - 1, dtype=values.dtype)
    most = ~sliding_min(~np.concatenate([edge, least, edge]), span)
    return np.flatnonzero(most == values)
