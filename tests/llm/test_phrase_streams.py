import random
import re
from collections import Counter

import pytest

from tessera.llm.phrase_streams import collocations


def expected(rows, least, top, percent=100):
    totals, f = Counter(), {}
    for text, lang in rows:
        counts = f.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, counts in f.items():
        good = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in good.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in good.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_rows():
    """Made-up texts: few words, set phrases, odd white space and breaks, repeated words, nulls and repeated rows."""
    rng = random.Random(3)
    phrases = ["New York City", "à la carte", "one one one one", "x\x01y z", "as soon as possible indeed"]
    rows = [(None, "en"), ("", "en"), (" .,\t", None), ("word", "fr"), ("a a a a a a a", None)]
    for i in range(120):
        words = [rng.choice(["the", "The", "of", "and", "é", "日本", *phrases]) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"])
                 for _ in range(rng.choice([3, 30, 60]))]
        rows.append(("".join(words), rng.choice(["en", "fr", None])))
    return rows + rows[-5:]


@pytest.mark.parametrize("least,top,percent,bits", [(10, 2000, 100, 1 << 26), (5, 7, 100, 1 << 15), (20, 50, 60, 1 << 15)])
def test_collocations_equal_brute_force(spark, least, top, percent, bits):
    rows = made_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, words string").repartition(3)
    got = collocations(docs, least, top, percent, bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, least, top, percent)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    from tessera.llm import phrase_streams
    monkeypatch.setattr(phrase_streams, "SLICE_BYTES", 50)
    rows = made_rows()
    import pyarrow as pa
    batch = pa.record_batch([pa.array([lang or "und" for _, lang in rows]), pa.array([text or "" for text, _ in rows])], names=["lang", "text"])
    whole = {lang: "\n".join(t or "" for t, other in rows if (other or "und") == lang) for lang in ("en", "fr", "und")}
    parts = {}
    for lang, data in phrase_streams.slices(batch):
        parts.setdefault(lang, []).append(re.split(r"[.,;:!?\x0A-\x0D]", data.tobytes().decode()))
    for lang, text in whole.items():
        pieces = re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        assert len(parts[lang]) > 1 and [p for part in parts[lang] for p in part if p] == [p for p in pieces if p]


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_memory_of_slices_is_bounded():
    import tracemalloc

    import pyarrow as pa

    from tessera.llm import phrase_streams
    text = "some words of a text that is long enough " * 50
    batch = pa.record_batch([pa.array(["en"] * 8000), pa.array([text] * 8000)], names=["lang", "text"])
    tracemalloc.start()
    try:
        for lang, data in phrase_streams.slices(batch):
            phrase_streams.Words(lang, data).phrases(2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * batch.nbytes
