"""Find every repeated window of a corpus without sending all windows through a shuffle.

Texts are sequences of units: bytes, or hashes of words. Consecutive windows that share their
smallest short hash (their mark) form a run, so equal windows anywhere lie in runs with equal
marks. A first scan counts short forms of the marks alone; a bitmap of those that occur twice then keeps
almost all other runs from being sent. Only runs whose mark occurs twice are looked at, and of equal runs
only the first is read: a passage that many documents copy arrives once. Runs with equal marks then meet in bins, where a
matcher finds the windows they have in common. A mark with more runs than a bin should hold, such as
a phrase of a third of all documents, is never brought together: Spark counts the windows of its runs by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bitmaps import BITMAP_ROW, frequent, hash_bitmap, hash_counts, passes
from tessera.llm.hashing import mix, prefix_sums, sliding_min, span_hashes, text_bytes, window_hashes, word_hashes
from tessera.session import ensure_checkpoint_dir, job_dir


class Units(NamedTuple):
    """How a text is taken apart: ``parts`` of its bytes that ``glue`` joins again, their ``values``, and so many ``blank`` parts."""

    parts: Callable[[bytes], bytes | list[bytes]]
    values: Callable[[np.ndarray], np.ndarray]
    glue: bytes
    blank: Callable[[int], bytearray | list[bytes]]


BYTES = Units(lambda data: data, lambda data: data, b"", bytearray)
WORDS = Units(bytes.split, word_hashes, b" ", lambda n: [b"-"] * n)

#: (values of all runs, where each run starts) -> sorted starts of repeated windows.
Matcher = Callable[[np.ndarray, np.ndarray], np.ndarray]

FIRST_ID = -(1 << 63)
#: Bits of a hash that are counted: enough to tell apart the marks of terabytes, in a row of few bytes.
COUNTED_BITS = (1 << 40) - 1
#: Bits of a bitmap for each of its hashes, and for all of them: 64 MB in every task.
HASH_BITS, MOST_BITS = 16, 1 << 29


def window_runs(units: np.ndarray, window: int, mark: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and mark of every run, and whether the run may repeat within itself.

    Two equal windows of one run hold the mark at two places, and the first of these drops out before the run ends.
    """
    short = window_hashes(units, mark)
    least = sliding_min(short, window - mark + 1)
    if not len(least):
        return (np.zeros(0, np.int64),) * 4
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ends = np.append(starts[1:], len(least)) - 1
    dropped = np.concatenate([[0], np.cumsum(short[:len(least)] == least)])
    return starts, ends, least[starts].view(np.int64), (dropped[ends] > dropped[starts]).astype(np.int64)


def sized_bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap whose size follows the number of hashes up to a limit, from which on it lets more others pass."""
    return hash_bitmap(hashes, min(max(1 << (HASH_BITS * hashes.count()).bit_length(), BITMAP_ROW), MOST_BITS))


def repeated_marks(docs: DataFrame, units: Units, window: int, mark: int, path: str) -> np.ndarray:
    """A bitmap of the marks that two runs have, or one run that may repeat within itself; ``path`` is a new folder for them."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                _, _, marks, loops = window_runs(units.values(text_bytes(text)), window, mark)
                yield np.repeat(marks & COUNTED_BITS, loops + 1)

    counts = docs.select("text").mapInArrow(lambda batches: hash_counts(marks(batches)), "hash bigint, n bigint")
    frequent(counts, 2).write.parquet(path)
    return sized_bitmap(docs.sparkSession.read.parquet(path))


def find_runs(docs: DataFrame, units: Units, window: int, mark: int, marks: np.ndarray) -> DataFrame:
    """The runs of all documents whose mark passes the bitmap ``marks``; ``loops`` is 1 if a run may repeat within itself."""
    names = ["mark", "run", "n", "id", "text_hash", "first", "loops"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in names]
            for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                values = units.values(text_bytes(text))
                found = window_runs(values, window, mark)
                known = passes((found[2] & COUNTED_BITS).view(np.uint64), marks)
                if known.any():
                    first, last, own, loops = (x[known] for x in found)
                    run = span_hashes(prefix_sums(values), first, last + window).view(np.int64)
                    values = own, run, last + window - first, np.full(len(first), doc_id), np.full(len(first), text_hash), first, loops
                    for column, value in zip(columns, values):
                        column.append(value)
            yield pa.record_batch([np.concatenate(c) for c in columns], names=names)

    return docs.mapInArrow(scan, ", ".join(f"{name} bigint" for name in names))


def only_runs(docs: DataFrame, runs: DataFrame, units: Units, window: int, mark: int) -> DataFrame:
    """``id, text_hash, content``: the documents that have ``runs``, with all units outside these runs blank.

    Units keep their places. Blank ones take next to no room in a shuffle, so each passage is sent about once, however
    many documents hold it. A bitmap tells the runs; one that passes by chance keeps its units.
    """
    document = F.xxhash64("id", "text_hash")
    places = sized_bitmap(runs.select(document.bitwiseXOR(F.col("first")).bitwiseAND(F.lit(COUNTED_BITS)).alias("hash")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, document in zip(*(c.to_pylist() for c in batch.columns)):
                data = text_bytes(text)
                values = units.values(data)
                first, last, _, _ = window_runs(values, window, mark)
                known = passes(((first ^ document) & COUNTED_BITS).view(np.uint64), places)
                if known.any():
                    parts, kept = units.parts(data.tobytes()), units.blank(len(values))
                    for a, b in zip(first[known].tolist(), (last[known] + window).tolist()):
                        kept[a:b] = parts[a:b]
                    rows.append((doc_id, text_hash, units.glue.join(kept) if units.glue else bytes(kept)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, (pa.int64(), pa.int64(), pa.binary()))],
                                  names=["id", "text_hash", "content"])

    return docs.select("id", "text_hash", "text", document).mapInArrow(scan, "id bigint, text_hash bigint, content binary")


def keyed(docs: DataFrame) -> DataFrame:
    """``id`` and ``text_hash`` name a document: rows that agree in both are one document delivered again."""
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(FIRST_ID)).alias("id"),
                       F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")


def spans_of(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merged spans covered by windows at sorted ``starts``."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, len(starts) - 1)] + window).tolist()))


def by_document(runs: DataFrame) -> DataFrame:
    """One row per document with the ``runs`` that it is to show."""
    return (runs.groupBy("id", "text_hash")
            .agg(F.sort_array(F.collect_set(F.struct("first", "n", "mark", "run", "copied"))).alias("runs")))


def count_windows(docs: DataFrame, runs: DataFrame, units: Units, window: int, keep_first: bool) -> DataFrame:
    """``runs`` with their ``spans`` of repeated windows, found by grouping window hashes.

    Windows are told apart by their hash and their mark, 128 bits together. Tasks count before the
    shuffle, so a window that very many runs share costs each task one row.
    """
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, chosen in zip(*(c.to_pylist() for c in batch.columns)):
                prefix = prefix_sums(units.values(text_bytes(text)))
                for r in chosen:
                    starts = np.arange(r["first"], r["first"] + r["n"] - window + 1)
                    rows.append((r["mark"], doc_id, text_hash, r["first"], span_hashes(prefix, starts, starts + window).view(np.int64)))
            types = (*[pa.int64()] * 4, pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)],
                                  names=["mark", "id", "text_hash", "first", "hashes"])

    def merge(starts: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spans_of(np.unique(x), window)] for x in starts])

    run = ["id", "text_hash", "first"]
    windows = (docs.join(by_document(runs), ["id", "text_hash"])
               .mapInArrow(hash_windows, "mark bigint, id bigint, text_hash bigint, first bigint, hashes array<bigint>")
               .select("mark", *run, F.posexplode("hashes").alias("at", "hash"))
               .withColumn("place", F.struct("id", "text_hash", F.col("first") + F.col("at"))))
    repeated = (windows.groupBy("mark", "hash").agg(F.min("place").alias("origin"), F.max("place").alias("last"))
                .where("origin != last").drop("last"))
    hits = windows.join(repeated, ["mark", "hash"])
    hits = hits.where("place != origin") if keep_first else hits
    spans = F.pandas_udf(merge, "array<struct<a:bigint,b:bigint>>")
    found = hits.groupBy(*run).agg(F.collect_list("at").alias("at")).select(*run, spans("at").alias("spans"))
    return runs.join(found, run, "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<a:bigint,b:bigint>>")))


def repeated_spans(docs: DataFrame, units: Units, matcher: Matcher, window: int, mark: int, keep_first: bool,
                   bin_runs: int = 40_000) -> DataFrame:
    """``id, text_hash, spans``: the units covered by repeated windows, for each document that has any.

    With ``keep_first`` a window's first place (by id, then position) does not count as repeated. One task
    matches about ``bin_runs`` runs at a time; marks with more runs than that are counted by window instead.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = keyed(docs)
    path = job_dir(spark, "repeats", fresh=True)
    find_runs(docs, units, window, mark, repeated_marks(docs, units, window, mark, f"{path}/marks")).write.parquet(f"{path}/found")
    runs = spark.read.parquet(f"{path}/found")
    name = F.xxhash64("id", "text_hash", "first")
    marks = (runs.groupBy("mark").agg(F.min(name).alias("low"), F.max(name).alias("high"), F.max("loops").alias("loops"))
             .where("low != high or loops = 1").select("mark"))
    runs.drop("loops").join(marks, "mark").write.parquet(f"{path}/runs")
    shared = spark.read.parquet(f"{path}/runs")
    total, largest = shared.groupBy("mark").count().agg(F.sum("count"), F.max("count")).first()
    bins = max(1, (total or 0) // bin_runs)
    place = F.struct("id", "text_hash", "first")
    originals = (shared.groupBy("mark", "run", "n").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                 .select("a.*", "mark", "run", "n", (F.col("a") != F.col("b")).alias("copied")))
    binned, counted = originals, None
    if (largest or 0) > bin_runs:
        crowded = originals.groupBy("mark").count().where(F.col("count") > bin_runs).select("mark").checkpoint()
        if not crowded.isEmpty():
            binned = originals.join(crowded, "mark", "left_anti")
            counted = count_windows(docs, originals.join(crowded, "mark", "left_semi"), units, window, keep_first)

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, content, chosen in zip(*(c.to_pylist() for c in batch.columns)):
                parts = units.parts(content)
                for r in chosen:
                    run = parts[r["first"]:r["first"] + r["n"]]
                    rows.append((r["mark"] % bins, r["mark"], r["run"], r["n"], doc_id, text_hash, r["first"], r["copied"],
                                 units.glue.join(run) if units.glue else run))
            types = (*[pa.int64()] * 7, pa.bool_(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 9, types)],
                                  names=["bin", "mark", "run", "n", "id", "text_hash", "first", "copied", "content"])

    def match(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["mark", "run", "n"]).sort_values(["id", "text_hash", "first"], ignore_index=True)
        values = units.values(np.frombuffer(units.glue.join(group["content"]), dtype=np.uint8))
        ends = group["n"].to_numpy().cumsum()
        starts = ends - group["n"].to_numpy()
        found = matcher(values, starts)
        cuts = np.searchsorted(found, np.append(starts, len(values)))
        spans = [[{"a": a, "b": b} for a, b in spans_of(found[i:j] - s, window)] for i, j, s in zip(cuts, cuts[1:], starts)]
        return group.drop(columns=["bin", "content"]).assign(spans=spans)

    fields = "mark bigint, run bigint, n bigint, id bigint, text_hash bigint, first bigint, copied boolean"
    binned.write.parquet(f"{path}/originals")
    binned = spark.read.parquet(f"{path}/originals")
    matched = (only_runs(docs, binned, units, window, mark).join(by_document(binned), ["id", "text_hash"])
               .mapInArrow(cut_runs, f"bin bigint, {fields}, content binary").groupBy("bin").applyInPandas(match, f"{fields}, spans array<struct<a:bigint,b:bigint>>"))
    (matched if counted is None else matched.unionByName(counted)).write.parquet(f"{path}/matched")
    matched = spark.read.parquet(f"{path}/matched")
    shifted = lambda spans: F.transform(spans, lambda s: F.struct((F.col("first") + s["a"]).alias("a"), (F.col("first") + s["b"]).alias("b")))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), F.col("n").alias("b")))
    once = matched if keep_first else matched.where("not copied")
    copies = matched.where("copied").select("mark", "run", "n", F.struct("id", "text_hash", "first").alias("original"))
    again = shared.join(copies, ["mark", "run", "n"])
    again = again.where(place != F.col("original")) if keep_first else again
    found = (once.where(F.size("spans") > 0).select("id", "text_hash", shifted(F.col("spans")).alias("spans"))
             .unionByName(again.select("id", "text_hash", shifted(whole).alias("spans"))))
    return found.groupBy("id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def covered(spans, n: int) -> np.ndarray:
    """Which of n units the spans cover."""
    change = np.zeros(n + 1, dtype=np.int64)
    for span in (spans if spans is not None else ()):
        change[span["a"]] += 1
        change[span["b"]] -= 1
    return np.cumsum(change[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and ``text`` with its document's ``spans`` (null when it has none)."""
    return (keyed(docs).join(spans, ["id", "text_hash"], "left")
            .select(F.when(F.col("id") != FIRST_ID, F.col("id")).alias("doc_id"), "text", "spans"))
