import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm.block_repeats import remove_repeats
from tessera.llm.repeats import BYTES, WORDS, find_runs, keyed, only_runs, repeated_marks
from tessera.llm.suffix_repeats import remove_repeated_bytes


def made_rows(seed):
    """Made-up texts with copied, shifted and looping passages, nulls and a row delivered twice."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "the", "of", "stone", "river", "x1", "moon"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(5, 40))] for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "loop " * 70), (4, "a b " * 50), (None, " ".join(passages[0]))]
    for i in range(5, 60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(passages)
            words += [word() for _ in range(rng.randrange(12))] + part[rng.randrange(4):len(part) - rng.randrange(4)]
        rows.append((i, " ".join(words)))
    return rows + [rows[30], (61, rows[31][1]), (62, rows[31][1] + "\n")]


def repeated(units, window, keep_first):
    """Units of each document covered by windows found elsewhere, by brute force."""
    places = defaultdict(list)
    for doc in sorted(units, key=lambda d: (d is not None, d)):
        for i in range(len(units[doc]) - window + 1):
            places[tuple(units[doc][i:i + window])].append((doc, i))
    gone = {doc: set() for doc in units}
    for found in places.values():
        for doc, i in found[1 if keep_first else 0:] if len(found) > 1 else ():
            gone[doc] |= set(range(i, i + window))
    return gone


#: Seeds, and how many runs may share a mark before their windows are counted instead.
CASES = [(0, 40_000), (1, 40_000), (2, 40_000), (0, 5), (1, 1)]


@pytest.mark.parametrize("seed, bin_runs", CASES)
def test_words(spark, seed, bin_runs):
    rows = made_rows(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, spans int")
    units = {i: (t or "").encode().split() for i, t in rows}
    gone = repeated(units, 8, True)
    got = remove_repeats(docs, 8, bin_runs).collect()
    assert len(got) == len(rows)
    for r in got:
        kept = b" ".join(w for i, w in enumerate(units[r.doc_id]) if i not in gone[r.doc_id]).decode()
        assert (r.n_words, r.n_removed, r.kept_text) == (len(units[r.doc_id]), len(gone[r.doc_id]), kept), r.doc_id


@pytest.mark.parametrize("seed, bin_runs", CASES)
def test_bytes(spark, seed, bin_runs):
    rows = made_rows(seed)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, spans int")
    units = {i: (t or "").encode() for i, t in rows}
    gone = repeated(units, 50, False)
    got = remove_repeated_bytes(docs, 50, bin_runs).collect()
    assert len(got) == len(rows)
    for r in got:
        data, out = units[r.doc_id], gone[r.doc_id]
        spans = sum(i in out and i - 1 not in out for i in range(len(data)))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(out), spans), r.doc_id
        assert bytes(r.kept) == bytes(b for i, b in enumerate(data) if i not in out)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeats(docs).count() == 0 and remove_repeated_bytes(docs).count() == 0


def test_runs_that_occur_once_are_not_sent(spark, tmp_path):
    rng = random.Random(5)
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = [(i, " ".join(f"w{rng.randrange(10**9)}" for _ in range(300)) + (" " + passage if i % 10 == 0 else "")) for i in range(100)]
    docs = keyed(spark.createDataFrame([*rows, (100, "again and " * 20)], "doc_id bigint, text string"))
    every = find_runs(docs, WORDS, 20, 5, np.full(1 << 12, 255, dtype=np.uint8)).collect()
    sent = find_runs(docs, WORDS, 20, 5, repeated_marks(docs, WORDS, 20, 5, str(tmp_path / "marks"))).collect()
    seen = Counter(r.mark for r in every)
    needed = {(r.id, r.first) for r in every if seen[r.mark] > 1 or r.loops}
    assert needed <= {(r.id, r.first) for r in sent} and {r.id for r in sent} >= {*range(0, 101, 10)}
    assert len(sent) < len(needed) + len(every) / 8


@pytest.mark.parametrize("units, window, mark", [(WORDS, 20, 5), (BYTES, 50, 32)])
def test_only_chosen_runs_keep_their_text(spark, units, window, mark):
    rng = random.Random(6)
    texts = {i: " ".join(f"w{rng.randrange(10**9)}" for _ in range(300)) for i in range(30)}
    docs = keyed(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"))
    runs = find_runs(docs, units, window, mark, np.full(1 << 12, 255, dtype=np.uint8)).where("id < 10 and first > 0").orderBy("id", "first")
    chosen = runs.dropDuplicates(["id"]).checkpoint()
    got = {r.id: units.parts(bytes(r.content)) for r in only_runs(docs, chosen, units, window, mark).collect()}
    for r in chosen.collect():
        parts = units.parts(texts[r.id].encode())
        assert len(got[r.id]) == len(parts) and got[r.id][r.first:r.first + r.n] == parts[r.first:r.first + r.n]
    blank = units.blank(1)[0]
    assert sum(part != blank for parts in got.values() for part in parts) < sum(len(units.parts(t.encode())) for t in texts.values()) / 8
