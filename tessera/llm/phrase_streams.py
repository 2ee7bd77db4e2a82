"""Collocations: phrases of two to five words that occur more often than their parts suggest.

Counting takes four scans, because most phrases are rare and must never reach a shuffle as text:

1. Word hashes are counted. A fixed-size bitmap keeps which of them are frequent.
2. Pairs of words that both pass the bitmap are counted, and give a second bitmap; likewise triples of
   words whose two pairs pass.
3. Phrases whose words, pairs and triples all pass are counted by their text, so the counts are exact.

A phrase cannot be frequent unless its parts are. A full bitmap lets more phrases through to the
next count and loses none, so its size need not grow with the corpus.

The frequent phrases are then kept as two sorted streams. In prefix order (word by word, the shorter
phrase first) the latest row of k words is always the first part of k words of the row at hand; in
suffix order, which compares phrases from their last word, it is the last part. One pass over each
stream reads all counts of left and right parts in step, without any lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bitmaps import frequent, hash_bitmap, hash_counts, passes
from tessera.llm.hashing import mix, prefix_sums, span_hashes, text_bytes, window_hashes
from tessera.session import ensure_checkpoint_dir

LONGEST = 5
#: Phrases that a task holds before it sends their counts.
HELD_PHRASES = 1 << 17
#: Arrays made from a slice take dozens of times its size.
SLICE_BYTES = 1 << 19

BREAK = np.zeros(256, dtype=bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
GAP = BREAK.copy()
GAP[list(b" \t")] = True


def slices(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each language as bytes, A to Z in lower case, cut at breaks into slices of about half a megabyte."""
    langs, texts = batch["lang"], batch["text"]
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    for lang in langs.unique().to_pylist():
        rows = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
        ends = np.cumsum(lengths[rows]) // SLICE_BYTES
        for some in np.split(rows, np.flatnonzero(np.diff(ends)) + 1):
            data = text_bytes("\n".join(texts.take(pa.array(some)).to_pylist()), lower=True)
            breaks = np.flatnonzero(BREAK[data])
            after = np.searchsorted(breaks, np.arange(SLICE_BYTES, len(data), SLICE_BYTES))
            for part in np.split(data, np.unique(breaks[after[after < len(breaks)]])):
                yield lang, part


class Words:
    """The words of one slice: where they stand, their hashes, and the piece each belongs to."""

    def __init__(self, lang: str, data: np.ndarray):
        edges = np.diff(np.concatenate([[True], GAP[data], [True]]).astype(np.int8))
        self.data, self.starts, self.ends = data, np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        self.hashes = span_hashes(prefix_sums(data), self.starts, self.ends)
        self.piece = np.cumsum(BREAK[data])[self.starts] if len(self.starts) else self.starts
        self.salt = mix(prefix_sums(text_bytes(lang))[-1:])

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every ``size`` consecutive words and whether they stand in one piece."""
        if len(self.starts) < size:
            return self.hashes[:0], np.zeros(0, dtype=bool)
        hashes = self.hashes if size == 1 else window_hashes(self.hashes, size)
        return mix(hashes ^ self.salt), self.piece[size - 1:] == self.piece[:len(hashes)]

    def text(self, first: int, size: int) -> str:
        spans = zip(self.starts[first:first + size].tolist(), self.ends[first:first + size].tolist())
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode("utf-8", "surrogatepass")


def frequent_hashes(docs: DataFrame, size: int, least: int, bits: int, parts: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of ``bits`` bits, set for every phrase of ``size`` words that occurs ``least`` times.

    With the bitmap ``parts`` of phrases one word shorter, only phrases whose two parts pass are counted. Hashes have
    32 bits here, which keeps the shuffle small; phrases that share one can only set a bit too many.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for lang, data in slices(batch):
                words = Words(lang, data)
                hashes, whole = words.phrases(size)
                if parts is not None and len(whole):
                    known = passes(words.phrases(size - 1)[0], parts)
                    whole = whole & known[1:] & known[:-1]
                yield hashes[whole].astype(np.uint32)

    return hash_bitmap(frequent(docs.mapInArrow(lambda batches: hash_counts(chosen(batches)), "hash bigint, n bigint"), least), bits)


def phrase_counts(docs: DataFrame, least: int, bits: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all frequent phrases; a null phrase has the number of all words."""
    bitmaps = [frequent_hashes(docs, 1, least, bits)]
    for size in (2, 3):
        bitmaps.append(frequent_hashes(docs, size, least, bits, bitmaps[-1]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = {}, {}

        def sent() -> pa.RecordBatch:
            langs, phrases = zip(*(texts[key] for key in counts))
            batch = pa.record_batch([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(counts.values(), pa.int64())],
                                    names=["lang", "phrase", "f"])
            counts.clear()
            texts.clear()
            return batch

        for batch in batches:
            for lang, data in slices(batch):
                words = Words(lang, data)
                texts[lang] = lang, None
                counts[lang] = counts.get(lang, 0) + len(words.starts)
                for size in range(1, LONGEST + 1):
                    hashes, whole = words.phrases(size)
                    if size <= len(bitmaps):
                        known = passes(hashes, bitmaps[size - 1])
                    for k in range(max(size - len(bitmaps), 0) + 1):
                        whole = whole & known[k:k + len(whole)]
                    at = np.flatnonzero(whole)
                    keys, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                    for key, i, more in zip(keys.tolist(), at[first].tolist(), n.tolist()):
                        if key in counts:
                            counts[key] += more
                        else:
                            counts[key], texts[key] = more, (lang, words.text(i, size))
                if len(counts) > HELD_PHRASES:
                    yield sent()
        if counts:
            yield sent()

    return (docs.mapInArrow(scan, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
            .where((F.col("f") >= least) | F.col("phrase").isNull()))


#: The cut of a phrase with the lowest score: ``1000 * a * n / (l * r)`` rounded down, in exact arithmetic.
WORST_CUT = """array_min(transform(sequence(1, size(words) - 1), k -> struct(
    cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))
        div (cast(lefts[k - 1] as decimal(19, 0)) * cast(rights[size(words) - k - 1] as decimal(18, 0))) as score,
    k, lefts[k - 1] as l, rights[size(words) - k - 1] as r)))"""


def part_counts(phrases: DataFrame, order: str, output: str) -> DataFrame:
    """Adds an array: the counts of the parts of 1, 2, ... words that lead to each row in the stream sorted by ``order``."""
    stream = Window.partitionBy("lang", F.col(order)[0]).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = [F.last(F.when(F.size("words") == k, F.col("a")), ignorenulls=True).over(stream) for k in range(1, LONGEST)]
    return phrases.withColumn(output, F.array(*latest))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, percent: int = 100, filter_bits: int = 1 << 26) -> DataFrame:
    """The ``top`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``. Texts split at ``.,;:!?`` and line breaks into pieces, and pieces at
    spaces and tabs into words; A to Z count as a to z. ``a`` is how often the phrase occurs, ``least`` times
    at least, ``n`` the number of words of its language, ``l`` and ``r`` how often the two sides of its weakest
    cut occur. A phrase inside a longer one that occurs ``percent`` as often is left out. Equal scores rank by
    count, then by phrase. A null language is ``und``; a null or empty text has no words, repeated rows count each
    time, and a table without frequent phrases gives no rows. ``filter_bits``, a power of two from 32,768 on, only
    changes speed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(docs, least, filter_bits).checkpoint()
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    phrases = counts.where(F.col("phrase").isNotNull()).select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("f").alias("a"))
    streams = part_counts(part_counts(phrases, "words", "lefts").withColumn("reversed", F.reverse("words")), "reversed", "rights")
    longer = phrases.where(F.size("words") > 2)
    inner = [longer.select("lang", F.expr(f"slice(words, {start}, size(words) - 1)").alias("words"), F.col("a").alias("longer"))
             for start in (1, 2)]
    extensions = inner[0].unionByName(inner[1]).groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    scored = (streams.where(F.size("words") > 1).join(extensions.hint("merge"), ["lang", "words"], "left")
              .where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
              .join(totals, "lang").withColumn("cut", F.expr(WORST_CUT)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
