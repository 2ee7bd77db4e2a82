"""Benchmark questions in documents, also when their numbers, names or units were exchanged.

Text becomes a template: numbers, capitalised words and measuring units turn into typed
placeholders. Windows of template tokens are hash-joined with those of the benchmark items. In a run
of matching windows each original value should stand for one value of the document; a window counts
by the share of its slots that keep to this. Capitals mark names only in normal writing, so
windows are also compared in lower case without name placeholders, and word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.functions.columns import free_name
from tessera.llm.hashing import mix, window_hashes

NUMBER = re.compile(r"[$€£+-]?[0-9][0-9.,:/-]*\w{0,3}%?")
UNITS = frozenset("mm cm m km kg g mg l ml kmh mph lb lbs oz ft feet inch inches mile miles hour hours minute minutes "
                  "second seconds day days week weeks month months year years dollar dollars euro euros percent".split())
EDGES = ".,;:!?\"'()[]{}<>|#*$%&"

#: Kinds of words, kept in the lowest three bits of their codes; the other bits hash the word in lower case.
NUMBER_WORD, UNIT_WORD, CAPITAL_UNIT, NAME_WORD, PLAIN_WORD = range(1, 6)

#: Placeholder of each kind (0 keeps the word): all placeholders, no names, and none.
VIEWS = np.array([[0, 1, 2, 3, 3, 0], [0, 1, 2, 2, 0, 0], [0, 0, 0, 0, 0, 0]], dtype=np.uint64)

WINDOWS = "window bigint, size int, view int, doc_id bigint, text_hash bigint, position int, slots array<string>, n_windows int"


class Codes(dict):
    """Token codes by raw word, filled as words appear and emptied when they grow past a limit."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bare = word.strip(EDGES)
        if not bare:
            code = 0
        else:
            small = bare.lower()
            if NUMBER.fullmatch(bare):
                kind = NUMBER_WORD
            elif bare[0].isupper():
                kind = CAPITAL_UNIT if small in UNITS else NAME_WORD
            else:
                kind = UNIT_WORD if small in UNITS else PLAIN_WORD
            code = xxh3_64_intdigest(small.encode("utf-8", "surrogatepass")) & ~7 | kind
        self[word] = code
        return code


CODES = Codes()


def word_codes(text: str | None) -> tuple[list[str], np.ndarray]:
    """Words that are more than punctuation, and their codes."""
    words = (text or "").split()
    codes = np.fromiter(map(CODES.__getitem__, words), dtype=np.uint64, count=len(words))
    kept = np.flatnonzero(codes)
    return (words if len(kept) == len(words) else [words[i] for i in kept]), codes[kept]


class Known:
    """A set of hashes; a table by their first bits spares most others the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.bits = np.sort(hashes), max(16, min(26, len(hashes).bit_length() + 4))
        self.table = np.zeros(1 << self.bits, dtype=bool)
        self.table[self.slot(self.hashes)] = True

    def slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.uint64) >> np.uint64(64 - self.bits)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` holds a member."""
        at = np.flatnonzero(self.table[self.slot(hashes)])
        if not len(at):
            return at
        found = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        return at[self.hashes[found] == hashes[at]]


def template_windows(docs: DataFrame, window: int, min_literals: int, sizes: list[int] | None = None,
                     wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of every view with at least ``min_literals`` words kept, as ``WINDOWS``.

    They have the given ``sizes``, or else ``window`` words, or all words of a shorter text. ``wanted`` limits
    them to known hashes.
    """
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(Known(wanted))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, codes = word_codes(text)
                kinds = (codes & np.uint64(7)).astype(np.int64)
                for view, placeholders in enumerate(VIEWS):
                    slot = placeholders[kinds]
                    tokens = mix(np.where(slot > 0, slot, codes | np.uint64(7)) + np.uint64(view << 3))
                    literals = np.concatenate([[0], np.cumsum(slot == 0)])
                    for size in [min(window, len(words))] if sizes is None else sizes:
                        hashes = window_hashes(tokens, size).view(np.int64) if size else np.zeros(0, dtype=np.int64)
                        at = np.arange(len(hashes)) if shared is None else shared.value.places(hashes)
                        at = at[literals[at + size] - literals[at] >= min_literals]
                        for i in at.tolist():
                            slots = [words[j].strip(EDGES).lower() for j in range(i, i + size) if slot[j]]
                            rows.append((int(hashes[i]), size, view, doc_id, text_hash, i, slots, len(at)))
            columns = list(zip(*rows)) or [[]] * 8
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.string()), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in WINDOWS.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), "text").mapInArrow(scan, WINDOWS)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, min_literals: int = 5, min_share: float = 0.3,
               max_broadcast: int = 4_000_000) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``text_hash``, ``item_id``, ``share`` and ``changed_slots``.

    ``items`` has ``item_id`` and ``text``. ``share`` is the part of the item's windows found, each
    weighed by its consistent slots, in the view that finds most. An item shorter than ``window`` words is one window of its own length. Items with fewer than
    ``min_literals`` words, null texts and empty tables give no rows; repeated rows give one. Up to ``max_broadcast`` item windows (8 bytes each) go to the scan, which
    then sends on matching windows only; beyond that all windows are joined, with the same result.
    """
    known = (template_windows(items.select(F.col("item_id").alias("doc_id"), "text"), window, min_literals)
             .select("window", "size", "view", F.col("doc_id").alias("item_id"), F.col("position").alias("at"),
                     F.col("slots").alias("original"), F.col("n_windows").alias("of")).distinct())
    hashes = known.select("window").distinct()
    sizes = sorted(row.size for row in known.select("size").distinct().collect())
    wanted = None
    if hashes.count() <= max_broadcast:
        wanted = np.array([row.window for row in hashes.toLocalIterator()], dtype=np.int64)
    pairs = template_windows(docs, window, min_literals, sizes, wanted).drop("n_windows", "view").join(known, ["window", "size"])
    document = ["doc_id", "text_hash", "item_id", "view", "of"]
    run = [*document, "shift"]
    slots = (pairs.repartition("doc_id", "text_hash", "item_id").withColumn("shift", F.col("position") - F.col("at"))
             .select(*run, "at", F.explode_outer(F.arrays_zip("original", "slots")).alias("v")).select(*run, "at", "v.*"))
    votes = F.count(F.lit(1)).over(Window.partitionBy(*run, "original", "slots"))
    usual = F.max(F.struct("votes", "slots")).over(Window.partitionBy(*run, "original"))["slots"]
    changed = F.when(F.col("original") != F.col("slots"), F.struct("original", "slots"))
    windows = (slots.withColumn("votes", votes).withColumn("agrees", F.coalesce((F.col("slots") == usual).cast("double"), F.lit(1.0)))
               .groupBy(*run, "at").agg(F.avg("agrees").alias("agreement"), F.collect_set(changed).alias("changed")))
    closest = F.max_by("changed", F.struct("agreement", -F.size("changed")))
    found = (windows.groupBy(*document, "at").agg(F.max("agreement").alias("agreement"), closest.alias("changed"))
             .groupBy(*document).agg(F.sum("agreement").alias("n"), F.size(F.array_distinct(F.flatten(F.collect_list("changed")))).alias("changed_slots")))
    best = F.max(F.struct((F.col("n") / F.col("of")).alias("share"), (-F.col("changed_slots")).alias("same"))).alias("best")
    return (found.groupBy("doc_id", "text_hash", "item_id").agg(best).where(F.col("best.share") >= min_share)
            .select("doc_id", "text_hash", "item_id", "best.share", (-F.col("best.same")).alias("changed_slots")))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows with a null id are judged like others.

    Null and empty texts and repeated rows stay as they are.
    """
    leak = free_name(docs, "leak")
    leaks = find_leaks(docs, items).select(F.struct("doc_id", "text_hash").alias(leak)).distinct()
    key = F.struct(docs["doc_id"].cast("bigint"), F.xxhash64(docs["text"]))
    return docs.join(leaks, key.eqNullSafe(F.col(leak)), "left_anti")
