"""Pack tokenised documents into fixed-length sequences by length patterns.

A pattern is a handful of length classes that fill a sequence, such as half + quarter + quarter.
Non-negative least squares fits how often each pattern repeats so that together they use up the
histogram of lengths; counts are rounded down and filled with real lengths, largest first. What is
left goes where it fits best. All of this works on the histogram, whose size is the sequence
length; the documents themselves are numbered and placed in parallel.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.numbering import number_rows

#: A sequence's contents: (length, copies) pairs.
Bin = tuple[tuple[int, int], ...]


class WordIds(dict):
    """Little-endian ids of each white-space word; the tokenizer never joins text across white space.

    Words of Latin letters go straight to the vocabulary's merge rules, all others through the whole
    tokenizer. The tables are emptied when they grow past ``limit`` words.
    """

    LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str, limit: int = 700_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model, self.pieces = self.tokenizer.model, {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        probe = ["Plain", "Wörter,", "Été."]
        self.direct = all(self.plain_word(*self.LETTERS.fullmatch(w).groups()) == self.whole(w) for w in probe)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def piece(self, text: str) -> bytes:
        found = self.pieces.get(text)
        if found is None:
            if len(self.pieces) >= self.limit:
                self.pieces.clear()
            tokens = self.model.tokenize(text if text.isascii() else text.translate(self.written))
            self.pieces[text] = found = array("I", [t.id for t in tokens]).tobytes()
        return found

    def plain_word(self, letters: str, end: str) -> bytes:
        return self.piece(letters.lower()) + (self.piece(end) if end else b"")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        plain = self.direct and self.LETTERS.fullmatch(word)
        self[word] = found = self.plain_word(*plain.groups()) if plain else self.whole(word)
        return found

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # Python takes these for white space, the tokenizer doesn't
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


_word_ids: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids.setdefault(tokenizer, None) or WordIds(tokenizer)
        _word_ids[tokenizer] = words
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                  names=names)

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(scan, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))


def least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Non-negative x that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        slope = np.where(active, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= tolerance * max(b.max(), 1):
            break
        active[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (best <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x = x + step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
        x = best
    return x


def fit_patterns(histogram: dict[int, int], capacity: int, classes: int, most: int) -> list[tuple[tuple[int, ...], float]]:
    """Patterns of up to ``most`` length classes that fill a sequence, with their fitted repeat counts."""
    unit = capacity / classes
    target = np.zeros(classes)
    for length, count in histogram.items():
        target[int(np.ceil(length / unit)) - 1] += count
    patterns = [(*head, classes - sum(head)) for n in range(most) for head in combinations_with_replacement(range(1, classes), n)
                if classes - sum(head) >= (head[-1] if head else 1)]
    patterns = [p for p in patterns if all(target[k - 1] for k in p)]
    if not patterns:
        return []
    uses = np.zeros((classes, len(patterns)))
    for j, pattern in enumerate(patterns):
        np.add.at(uses[:, j], np.array(pattern) - 1, 1)
    return [(p, x) for p, x in zip(patterns, least_squares(uses, target)) if x >= 1]


def fill_patterns(left: Counter, patterns: list[tuple[tuple[int, ...], float]], capacity: int, classes: int,
                  part: float) -> list[tuple[Bin, int]]:
    """Put real lengths, largest first, into ``part`` of the fitted sequences; takes them from ``left``."""
    stock = defaultdict(list)
    for length in sorted(left):
        stock[int(np.ceil(length * classes / capacity))].append(length)
    filled = []
    for pattern, repeats in patterns:
        todo = int(repeats * part)
        while todo and all(stock[k] for k in pattern):
            chosen = Counter(stock[k][-1] for k in pattern)
            times = min(todo, *(left[length] // n for length, n in chosen.items()))
            if not times:  # one document of this length is left, but the pattern takes more
                break
            for length, n in chosen.items():
                left[length] -= n * times
            for k in set(pattern):
                while stock[k] and not left[stock[k][-1]]:
                    stock[k].pop()
            filled.append((tuple(chosen.items()), times))
            todo -= times
    return filled


def fit_best(left: Counter, filled: list[tuple[Bin, int]], capacity: int) -> list[tuple[Bin, int]]:
    """Place what is left, largest first, into the fullest sequences with room, or into new ones."""
    room, spaces = defaultdict(list), []

    def put(contents: Bin, times: int) -> None:
        space = capacity - sum(length * n for length, n in contents)
        if not room[space]:
            insort(spaces, space)
        room[space].append((contents, times))

    for contents, times in filled:
        put(contents, times)
    for length in sorted((k for k, n in left.items() if n), reverse=True):
        count = left[length]
        while count:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = min(capacity // length, count)
                put(((length, each),), count // each)
                count %= each
                continue
            space = spaces[at]
            contents, times = room[space].pop()
            if not room[space]:
                spaces.pop(at)
            each = min(space // length, count)
            used = min(times, count // each)
            put((*contents, (length, each)), used)
            if times > used:
                put(contents, times - used)
            count -= each * used
    return [entry for entries in room.values() for entry in entries]


def plan_sequences(histogram: dict[int, int], capacity: int, most: int = 4) -> list[tuple[Bin, int]]:
    """Sequence contents with their repeat counts; the best of several class widths and fitted parts."""
    plans = []
    for classes in (16, 32, 64):
        patterns = fit_patterns(histogram, capacity, classes, most if classes < 64 else min(most, 3))
        for part in (1.0, 0.75, 0.5, 0.25):
            left = Counter(histogram)
            plans.append(fit_best(left, fill_patterns(left, patterns, capacity, classes, part), capacity))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def slot_table(plan: list[tuple[Bin, int]]) -> pd.DataFrame:
    """For each length, runs of places: rank of the first, how many, its sequence and offset."""
    rows, taken, sequence = [], Counter(), 0
    for contents, times in plan:
        offset = 0
        for length, n in contents:
            for _ in range(n):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += times
                offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``; no sequence exceeds ``capacity``.

    ``tokenizer`` is the path of a vocabulary file that every executor can read. Each document ends with
    ``end_id``; only documents longer than a sequence are cut. Null and empty texts are that one id.
    Repeated rows and rows without an id are packed like others.
    """
    pieces = number_rows(token_pieces(docs, tokenizer, capacity, end_id), "length", "rank")
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = slot_table(plan_sequences(histogram, capacity))
    keys = slots["length"].to_numpy() << 44 | slots["rank"].to_numpy()
    ranks, sequences, starts = (slots[c].to_numpy() for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": starts[at]})

    return (pieces.withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))
