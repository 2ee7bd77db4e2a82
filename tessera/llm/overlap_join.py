"""Near-duplicate documents: an exact Jaccard join on word shingles by T-occurrence search.

1. Every document becomes its set of distinct shingle hashes. In sorted hash order two linked
   sets keep at least one pair of neighbouring values within the first ``2(1-t)n + 1`` pairs of
   each: a lost value breaks two pairs, an added one breaks one. Those pairs are the document's
   keys, and a shared passage alone seldom gives a common one.
2. Documents with a common key form a block, named for the smallest id that has the key. Blocks are cut
   where sizes differ too much for a link, and only texts that still have company are shuffled.
3. Inside a block an inverted index maps shingles to documents. A query merges its short lists
   with a heap, probes the long ones by binary search (DivideSkip) and keeps documents that
   reach the required overlap. Pairs that are already connected are skipped.
4. Blocks over a size limit are searched in parts, each with the block's first document. Whatever
   is then not connected to that document is searched against all the other parts, so no link is lost.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from heapq import merge
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import text_bytes, window_hashes, word_hashes
from tessera.operators.graph import component_roots
from tessera.session import ensure_checkpoint_dir

#: Bits in one row of Spark's bitmap aggregate.
BITMAP_ROW = 1 << 15


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text_bytes(text, lower=True))
    return np.unique(window_hashes(words, min(size, max(len(words), 1))))


def required_overlap(a: int, b: np.ndarray, percent: int) -> np.ndarray:
    """The smallest intersections of a set of size a and sets of sizes b with ``100 * intersection >= percent * union``."""
    return -(-percent * (a + b) // (100 + percent))


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect every component of sets linked at ``percent`` similarity.

    A query is compared with all sets of a fitting size outside its component that were no query yet. Sets in
    the largest component so far wait: once every set outside it was a query, no link between components
    can be missing. Many near copies of one text thus need few queries.
    """
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: (len(sets[i]), i))
    if len(order) < 2:
        return []
    sizes = [len(sets[i]) for i in order]
    values = np.concatenate([sets[i] for i in order])
    owners = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    owners_sorted = owners[by_value]
    first = np.flatnonzero(np.concatenate([[True], np.diff(values[by_value]) != 0]))
    ends = np.append(first[1:], len(values))
    lengths = ends - first
    list_of = np.empty(len(values), dtype=np.int64)
    list_of[by_value] = np.repeat(np.arange(len(first)), lengths)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    size_of, found = np.array(sizes), []
    component, unasked = np.arange(len(order)), np.ones(len(order), dtype=bool)

    def search(query: int) -> None:
        size = sizes[query]
        need = -(-percent * size // 100)
        mine = list_of[offsets[query]:offsets[query + 1]]
        mine = mine[lengths[mine] > 1]
        if len(mine) < need:
            return
        wanted = unasked & (component != component[query])
        wanted[:bisect_left(sizes, need)] = wanted[bisect_right(sizes, 100 * size // percent):] = False
        mine = mine[np.argsort(lengths[mine], kind="stable")]
        n_long = min(need - 1, int(need / (0.01 * log(lengths[mine[-1]]) + 1)))
        lists = [owners_sorted[first[k]:ends[k]] for k in mine.tolist()]
        short = (x[wanted[x]].tolist() for x in lists[:len(lists) - n_long])
        others, seen = np.unique(np.fromiter(merge(*filter(None, short)), dtype=np.int64), return_counts=True)
        overlap = required_overlap(size, size_of[others], percent)
        for left, x in zip(range(n_long, 0, -1), lists[len(lists) - n_long:]):
            near = seen + left >= overlap
            if not near.any():
                return
            others, seen, overlap = others[near], seen[near], overlap[near]
            seen = seen + (x[np.minimum(x.searchsorted(others), len(x) - 1)] == others)
        others = others[seen >= overlap]
        joined, one_each = np.unique(component[others], return_index=True)
        found.extend((order[query], order[other]) for other in others[one_each].tolist())
        component[np.isin(component, joined)] = component[query]

    while len(rest := np.flatnonzero(unasked & (component != np.bincount(component).argmax()))):
        unasked[rest[0]] = False
        search(int(rest[0]))
    return found


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the number of shingles and two order-free sums that identify the set."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            sums = [int(x.sum(dtype=np.uint64).astype(np.int64)) for x in sets]
            marks = [int(np.bitwise_xor.reduce(x).astype(np.int64)) if len(x) else 0 for x in sets]
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                                   pa.array(sums, pa.int64()), pa.array(marks, pa.int64())],
                                  names=["doc_id", "n_shingles", "total", "mark"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, n_shingles bigint, total bigint, mark bigint")


def neighbour_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, doc_id) for blocking; within a task only the first of equal sets sends its keys."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = shingle_set(text, size)
                mark = (len(values), values.sum(dtype=np.uint64), values[:1].tobytes())
                if len(values) > 1 and mark not in sent:
                    sent.add(mark)
                    n = 2 * (100 - percent) * len(values) // 100 + 1
                    keys.append((values[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ values[1:])[:n].view(np.int64))
                    ids.append(np.full(len(keys[-1]), doc_id))
            if keys:
                yield pa.record_batch([np.concatenate(keys), np.concatenate(ids).astype(np.int64)], names=["key", "doc_id"])

    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInArrow(scan, "key bigint, doc_id bigint")


def similar_sizes(members: DataFrame, percent: int) -> DataFrame:
    """``block`` and ``doc_id`` after each block is cut where no document before a size is large enough to link with it.

    Each part is named for its smallest id; a part of one document is left out.
    """
    by_size = Window.partitionBy("block").orderBy("n_shingles")
    leap = 100 * F.lag("n_shingles").over(by_size) < percent * F.col("n_shingles")
    part = Window.partitionBy("block", "run")
    return (members.withColumn("leap", leap).withColumn("run", F.count_if("leap").over(by_size))
            .select(F.min("doc_id").over(part).alias("block"), "doc_id", F.max("doc_id").over(part).alias("last"))
            .where("block < last").select("block", "doc_id").distinct())


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all rows of ``docs`` whose id is in ``ids``, and of a few others.

    A bitmap of about one byte an id goes to the documents, so the texts of the others need not be shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(max(BITMAP_ROW, 8 * ids.count())))
    row, place = F.floor(bit / BITMAP_ROW), bit % BITMAP_ROW
    bitmap = ids.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(place).alias("bitmap"))
    known = F.expr("getbit(conv(hex(substring(bitmap, cast(place div 8 as int) + 1, 1)), 16, 10)::int, cast(place % 8 as int)) = 1")
    return (docs.select("doc_id", "text", row.alias("row"), place.alias("place")).join(F.broadcast(bitmap), "row").where(known)
            .select("doc_id", "text"))


def search_blocks(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) inside each (block, part, other) group of ``members``, by T-occurrence search.

    Groups receive texts, which take less than half the room of their shingles.
    """
    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc_id", "text"])
        ids = group["doc_id"].tolist()
        pairs = linked_pairs([shingle_set(text, size) for text in group["text"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    members = members.checkpoint()
    return (members.join(texts_of(docs, members.select("doc_id")), "doc_id").select("block", "part", "other", "doc_id", "text")
            .groupBy("block", "part", "other").applyInPandas(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, part_shingles: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) for every row of ``docs``.

    Words are runs of bytes other than ASCII white space, with A to Z in lower case; two documents link
    when their sets of distinct shingles have a Jaccard similarity of ``percent`` or more. A document
    without words links with nothing. Rows that share an id count as one document with several texts;
    a row without an id takes no part and has no component. ``part_shingles`` bounds what one task
    searches at a time, not what is found.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = document_sets(docs, shingle).checkpoint()
    keyed = sets.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    same = ["n_shingles", "total", "mark"]
    classes = keyed.groupBy(*same).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    copies = keyed.join(classes, same).select(F.col("doc_id").alias("a"), "b").where("a != b")

    # One shuffle serves the grouping and the join back: Spark reuses it as both ask for the same rows, hence the
    # filter that the joins imply. A row is two numbers, and equal sets send theirs once a task.
    keys = neighbour_keys(docs, shingle, percent).where("key is not null and doc_id is not null").repartition("key")
    blocks = keys.groupBy("key").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last")).where("block < last")
    sizes = keyed.groupBy("doc_id").agg(F.sum("n_shingles").alias("n"))
    found = keys.join(blocks.drop("last"), "key").select("block", "doc_id").distinct()
    members = similar_sizes(found.join(keyed.select("doc_id", "n_shingles"), "doc_id"), percent).join(sizes, "doc_id").checkpoint()
    parts = (members.groupBy("block").agg(F.ceil(F.sum("n") / part_shingles).cast("int").alias("parts")))
    dealt = (members.join(parts, "block")
             .withColumn("part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(0).cast("int")))
    first = dealt.where("doc_id = block and parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    once = (dealt.where("doc_id != block or parts = 1").unionByName(first)
            .select("block", "part", F.lit(0).alias("other"), "doc_id"))
    links = search_blocks(once, docs, shingle, percent).unionByName(copies).checkpoint()
    roots = component_roots(links)

    large = dealt.where("parts > 1")
    if large.limit(1).count():
        of = lambda name, out: roots.select(F.col("vertex").alias(name), F.col("root").alias(out))
        split = (large.join(of("doc_id", "mine"), "doc_id", "left").join(of("block", "main"), "block", "left")
                 .withColumn("apart", F.coalesce("mine", "doc_id") != F.coalesce("main", "block")).checkpoint())
        rest = split.where("apart")
        others = rest.groupBy("block").agg(F.ceil(F.sum("n") / part_shingles).cast("int").alias("others"))
        share = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.col("others")).cast("int")
        spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        again = (rest.join(others, "block").withColumn("other", share).withColumn("part", spread("parts"))
                 .unionByName(split.join(others, "block").withColumn("other", spread("others")))
                 .select("block", "part", "other", "doc_id").distinct())
        roots = component_roots(links.unionByName(search_blocks(again, docs, shingle, percent)))
    return (sets.join(roots.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80, max_broadcast: int = 4_000_000) -> DataFrame:
    """``docs`` without near-duplicates: the smallest id of each component stays, once; rows without an id all stay.

    Only rows whose id occurs more than once are shuffled to keep one of them. Up to ``max_broadcast`` ids to drop (8 bytes
    each) go to the documents, which are then filtered where they lie; beyond that both are joined, with the same result.
    """
    odd = (near_duplicates(docs, shingle, percent).where(F.col("doc_id").isNotNull()).groupBy("doc_id")
           .agg((F.min("component_id") == F.col("doc_id")).alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1 or not stays").checkpoint())
    sent = F.broadcast if odd.count() <= max_broadcast else lambda ids: ids
    repeated = docs.join(sent(odd.where("stays").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(sent(odd.select("doc_id")), "doc_id", "left_anti").select(*docs.columns).unionByName(repeated)
