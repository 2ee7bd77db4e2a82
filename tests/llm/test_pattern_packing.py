import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.pattern_packing import least_squares, pack_documents, plan_sequences

FOLDER = os.environ.get("TOKENIZER_DIR")


def test_least_squares_finds_a_planted_solution():
    rng = np.random.default_rng(1)
    a, x = rng.random((20, 12)), np.maximum(rng.normal(size=12), 0)
    assert np.allclose(least_squares(a, a @ x), x, atol=1e-6)


@pytest.mark.parametrize("seed", range(3))
def test_plan_uses_every_document_once_and_few_sequences(seed):
    rng = random.Random(seed)
    histogram = Counter(min(4096, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(20_000))
    plan = plan_sequences(histogram, 4096)
    used = Counter()
    for contents, times in plan:
        assert sum(length * n for length, n in contents) <= 4096
        for length, n in contents:
            used[length] += n * times
    assert used == histogram
    least = -(-sum(k * n for k, n in histogram.items()) // 4096)
    assert sum(times for _, times in plan) <= 1.002 * least + 1


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_pieces_round_trip(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [None, "", "  ", "It's O'Neill's <|endoftext|> end", "ÀÉ ſtraße İstanbul ΣΑΣ e\u0301 \u0301x", "a\x1cb\u00a0c\u2003d\x85e", "12 cafés, 3.5%!!",
             "word " * 700, *(" ".join(rng.choice(["Alpha", "beta,", "gamma.", "δέλτα", "x1"]) for _ in range(rng.randrange(200))) for _ in range(60))]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, rank int")
    got = pack_documents(docs, path, capacity=256).collect()
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at:at + 256], dtype="<u4")
            expected[i, k, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        ends = [0]
        for offset, length in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert pack_documents(docs.limit(0), path).count() == 0
