import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.llm.kd_shards import kd_shards, text_order


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randrange(1, 400), "hot" if i % 3 else rng.choice("abc"), None) for i in range(4000)]
    rows += [(None, None, None, 1), (5, "", "a", 2), (5, "", "a", 2)] + [(9000 + i, "copy " * 40, "hot", 3) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard int")
    dimensions = {"source": text_order("source"), "length": F.length("text")}
    got = kd_shards(docs, dimensions, shards=7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    slots, size = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 7 + 3 * 800


def test_leaves_follow_the_target_and_odd_tables(spark):
    docs = spark.createDataFrame([(i, "x" * 99) for i in range(100)], "doc_id bigint, text string")
    dimensions = {"length": F.length("text")}
    sizes = kd_shards(docs, dimensions, target_bytes=2500).groupBy("shard").sum("size").collect()
    assert len(sizes) == 4 and all(abs(r[1] - 2500) <= 300 for r in sizes)
    assert kd_shards(docs.limit(0), dimensions, shards=8).count() == 0
    assert kd_shards(docs.limit(1), dimensions, shards=8).count() == 1
