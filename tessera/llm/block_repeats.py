"""Remove passages that occur earlier in the corpus, found through fixed reference blocks.

The index holds non-overlapping blocks of half a window; every rolling stretch of that length
probes it. Any repeated window contains a whole block of its other copy, so hits mark all places
worth extending. They are extended to whole windows and joined into maximal exact repeats.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import window_hashes
from tessera.llm.repeats import WORDS, covered, repeated_spans, with_spans

RESULT = "n_words bigint, n_removed bigint, kept_text string"


def window_starts(starts: np.ndarray, total: int, window: int) -> np.ndarray:
    """Starts of all windows that lie within one run."""
    ends = np.append(starts[1:], total)
    sizes = np.maximum(ends - starts - window + 1, 0)
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def match_blocks(window: int):
    """A matcher: windows that also stand in an earlier run, or earlier in their own."""
    block = window // 2

    def match(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        rolling = window_hashes(values, block)
        offset = np.arange(len(rolling)) - np.repeat(starts, np.diff(np.append(starts, len(values))))[:len(rolling)]
        index, counts = np.unique(rolling[offset % block == 0], return_counts=True)
        at = np.minimum(np.searchsorted(index, rolling), len(index) - 1)
        hit = (index[at] == rolling) & ((counts[at] > 1) | (offset % block != 0))
        aligned = np.flatnonzero(offset % block == 0)
        hit[aligned] |= np.isin(rolling[aligned], rolling[hit])  # a block that only other stretches repeat
        near = np.concatenate([[0], np.cumsum(hit)])
        places = window_starts(starts, len(values), window)
        places = places[near[places + window - block + 1] > near[places]]
        whole = window_hashes(values, window)[places]
        order = np.argsort(whole, kind="stable")
        again = np.concatenate([[False], whole[order][1:] == whole[order][:-1]]) if len(order) else np.zeros(0, dtype=bool)
        return np.sort(places[order[again]])

    return match


def remove_repeats(docs: DataFrame, window: int = 20, bin_runs: int = 40_000) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row: words outside repeated windows, joined by spaces.

    A word goes when a window of ``window`` words covers it that also starts earlier: in a document with a
    smaller id, or before in the same one. Documents without an id come first; of two texts under one
    id the one with the smaller hash does. A row delivered twice counts once, and both rows get its result.
    Null and empty texts have no words.
    """
    spans = repeated_spans(docs, WORDS, match_blocks(window), window, max(window // 4, 1), keep_first=True,
                           bin_runs=bin_runs)

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            gone = covered(found, len(words))
            kept = b" ".join(w for w, out in zip(words, gone.tolist()) if not out)
            rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return with_spans(docs, spans).select("doc_id", F.pandas_udf(cut, RESULT)("text", "spans").alias("r")).select("doc_id", "r.*")
