"""Bitmaps of frequent hashes, with which a later scan of the same texts leaves out what cannot matter.

Two values that share a bit only let too much through, so a bitmap of bounded size never loses anything.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes that a task holds before it counts and sends them.
HELD_HASHES = 1 << 20
#: Bits in one row of Spark's bitmap aggregate.
BITMAP_ROW = 1 << 15


def hash_counts(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``hash`` and ``n``: how often each value occurs, counted over about a million values at a time."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([values.astype(np.int64), counts.astype(np.int64)], names=["hash", "n"])

    for values in arrays:
        held.append(values)
        size += len(values)
        if size >= HELD_HASHES:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def frequent(counts: DataFrame, least: int) -> DataFrame:
    """Every ``hash`` whose ``n`` add up to ``least`` or more."""
    return counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def hash_bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, a power of two from 32,768 on, set for every ``hash`` (not negative)."""
    bit = F.col("hash") % bits
    rows = (hashes.groupBy(F.floor(bit / BITMAP_ROW).alias("row")).agg(F.bitmap_construct_agg(bit % BITMAP_ROW).alias("bitmap"))
            .toLocalIterator())
    bitmap = np.zeros((bits // BITMAP_ROW, BITMAP_ROW // 8), dtype=np.uint8)
    for row in rows:
        bitmap[row["row"]] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return bitmap.ravel()


def passes(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    bit = hashes % np.uint64(8 * len(bitmap))
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
