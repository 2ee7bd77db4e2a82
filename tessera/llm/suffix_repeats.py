"""Remove every byte string of a given length that occurs twice, by a hash-compared suffix sort.

Suffixes are sorted by the polynomial hash of their first bytes, taken from prefix sums in constant
time; equal ones end up side by side. How far two neighbours agree is found by binary search over the
same prefix sums, and each agreement is confirmed on the bytes themselves.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.block_repeats import window_starts
from tessera.llm.hashing import prefix_sums, span_hashes, text_bytes
from tessera.llm.repeats import BYTES, covered, repeated_spans, spans_of, with_spans

RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many units from ``a`` and ``b`` on agree, up to ``most``: binary search over span hashes."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(prefix, a, a + middle) == span_hashes(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def match_suffixes(window: int):
    """A matcher: all windows that stand in two places."""
    def match(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix = prefix_sums(values)
        places = window_starts(starts, len(values), window)
        ends = np.append(starts[1:], len(values))
        limit = ends[np.searchsorted(starts, places, side="right") - 1]
        order = np.argsort(span_hashes(prefix, places, places + window), kind="stable")
        left, right = places[order[:-1]], places[order[1:]]
        same = span_hashes(prefix, left, left + window) == span_hashes(prefix, right, right + window)
        left, right = left[same], right[same]
        # Neighbours whose predecessors agree too only continue an agreement that starts before them.
        pairs = np.sort(left * len(values) + right)
        opens = ~np.isin(left * len(values) + right - len(values) - 1, pairs)
        a, b = left[opens], right[opens]
        at = lambda x: limit[np.searchsorted(places, x)]
        length = common_extension(prefix, a, b, np.minimum(at(a) - a, at(b) - b))
        data = values.tobytes()
        found = np.zeros(len(values) + 1, dtype=np.int64)
        for i, j, n in zip(a.tolist(), b.tolist(), length.tolist()):
            if data[i:i + n] == data[j:j + n]:
                for k in (i, j):
                    found[k] += 1
                    found[k + n - window + 1] -= 1
        return np.flatnonzero(np.cumsum(found) > 0)

    return match


def remove_repeated_bytes(docs: DataFrame, window: int = 200, bin_runs: int = 40_000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row: the UTF-8 bytes outside repeated windows.

    Every copy goes, the first one too; windows never cross documents, and overlapping ones count. A row
    delivered twice counts once, and both rows get its result. Null and empty texts have no bytes.
    """
    spans = repeated_spans(docs, BYTES, match_suffixes(window), window, min(32, window), keep_first=False,
                           bin_runs=bin_runs)

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data = text_bytes(text)
            gone = covered(found, len(data))
            rows.append((len(data), int(gone.sum()), len(spans_of(np.flatnonzero(gone), 1)), data[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(docs, spans).select("doc_id", F.pandas_udf(cut, RESULT)("text", "spans").alias("r")).select("doc_id", "r.*")
