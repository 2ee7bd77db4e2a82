"""Shards of nearly equal bytes from a k-d tree over document metadata.

The tree splits a group of documents at the weighted median of its widest dimension, so that each
side gets bytes in proportion to its number of shards, until every leaf is one shard. Medians come
from distributed histograms that are refined around the cut. Documents with the same value are told
apart by their text's checksum and then by id, so one source or language may hold most of the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.numbering import number_rows
from tessera.session import ensure_checkpoint_dir

#: Bits of a sort key: quantised value, then 32 bits of checksum, then 10 of hashed id.
VALUE_BITS, TIE_BITS = 20, 42
BIN_BITS = 12


def text_order(column: str) -> Column:
    """A number that sorts like the first six bytes of a string; null is 0."""
    start = F.rpad(F.substring(F.hex(F.encode(F.coalesce(F.col(column), F.lit("")), "UTF-8")), 1, 12), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def sort_keys(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """``rows`` with ``keys``, one 62-bit sort key per dimension over the whole range of its values."""
    named = rows.withColumns({f"_{k}": F.coalesce(c.cast("double"), F.lit(0.0)) for k, c in dimensions.items()})
    ends = named.agg(*[f(f"_{k}").alias(f"{f.__name__}_{k}") for k in dimensions for f in (F.min, F.max)]).first()
    tie = F.coalesce("text_crc32", F.lit(0)) * 1024 + F.pmod(F.xxhash64("doc_id"), F.lit(1024))
    keys = []
    for k in dimensions:
        low, high = ends[f"min_{k}"] or 0.0, ends[f"max_{k}"] or 0.0
        level = F.floor((F.col(f"_{k}") - low) * ((2 ** VALUE_BITS - 1) / ((high - low) or 1.0)))
        keys.append(F.shiftleft(level.cast("bigint"), TIE_BITS) + tie)
    return named.withColumn("keys", F.array(*keys)).drop(*[f"_{k}" for k in dimensions])


def weighted_cuts(rows: DataFrame, wanted: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each node the key under which ``wanted`` bytes lie, to within ``tolerance`` of its bytes.

    ``rows`` has ``node``, ``key`` and ``size``. Each pass counts bytes in 4,096 bins per node and goes
    on inside the bin that holds the cut.
    """
    spark = rows.sparkSession
    low, under, shift, cuts = dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0.0), VALUE_BITS + TIE_BITS, {}
    while low:
        shift = max(shift - BIN_BITS, 0)
        starts = spark.createDataFrame(list(low.items()), "node int, low bigint")
        number = F.shiftright(F.col("key") - F.col("low"), shift)
        bins = (rows.join(F.broadcast(starts), "node").where((F.col("key") >= F.col("low")) & (number < 2 ** BIN_BITS))
                .groupBy("node", number.alias("bin")).agg(F.sum("size").alias("size")).orderBy("node", "bin").collect())
        for node in list(low):
            mine = [row for row in bins if row.node == node]
            for row in mine:
                if under[node] + row.size > wanted[node]:
                    break
                under[node] += row.size
            if not mine:
                cuts[node] = low.pop(node)
                continue
            start = low[node] + (row.bin << shift)
            if shift == 0 or row.size <= tolerance:
                after = wanted[node] - under[node] > row.size / 2
                cuts[node] = start + (1 << shift if after else 0)
                del low[node]
            else:
                low[node] = start
    return cuts


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None, target_bytes: int = 1 << 30,
              tolerance: float = 0.001) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard.

    ``size`` is the text's UTF-8 bytes plus 1. Without ``shards`` there are as many as leaves of
    ``target_bytes`` need. ``dimensions`` are numeric columns of ``docs``; nulls count as 0. A cut misses its
    aim by at most ``tolerance`` of a shard or half of one document. Copies of a text mostly stay together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    sized = docs.select("doc_id", *[c.alias(k) for k, c in dimensions.items()],
                        (F.octet_length(data) + 1).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32")).checkpoint()
    rows = (sort_keys(sized, {k: F.col(k) for k in dimensions})
            .select("doc_id", "size", "text_crc32", "keys", F.lit(0).alias("node")).checkpoint())
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    pending = {0: shards}  # a node's number is that of its first shard
    while split := {node: n for node, n in pending.items() if n > 1}:
        values = [F.shiftright(F.get("keys", F.lit(i)), TIE_BITS) for i in range(len(dimensions))]
        widths = rows.groupBy("node").agg(F.sum("size").alias("size"), F.array(*[F.max(v) - F.min(v) for v in values]).alias("width"))
        stats = {row.node: row for row in widths.collect() if row.node in split}
        widest = {node: row.width.index(max(row.width)) for node, row in stats.items()}
        if not stats:
            break
        spark = rows.sparkSession
        chosen = spark.createDataFrame(list(widest.items()), "node int, dimension int")
        keyed = rows.join(F.broadcast(chosen), "node").select("node", F.get("keys", "dimension").alias("key"), "size")
        wanted = {node: row.size * (split[node] // 2) / split[node] for node, row in stats.items()}
        cuts = weighted_cuts(keyed, wanted, tolerance * total / shards)
        table = [(node, widest[node], cuts[node], split[node] // 2) for node in stats]
        rule = spark.createDataFrame(table, "node int, dimension int, cut bigint, step int")
        right = F.get("keys", "dimension") >= F.col("cut")
        rows = (rows.join(F.broadcast(rule), "node", "left")
                .withColumn("node", F.when(right, F.col("node") + F.col("step")).otherwise(F.col("node"))).drop("dimension", "cut", "step"))
        pending = {k: v for node, n in pending.items() for k, v in ((node, max(n // 2, 1)), (node + n // 2, n - n // 2))}
    return number_rows(rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard")), "shard", "slot")
