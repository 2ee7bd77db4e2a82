"""Ordered per-key computations that stay parallel for hot keys.

Many rules ask, for each row, for a sum over the same key's rows in a time
range such as "strictly earlier, within 90 days" or "the last hour up to and
including now". A window partitioned by the key alone sends a hot key (one
customer may hold a third of all payments) to a single task, and a sliding
range frame re-aggregates the whole frame for every row.

The helpers here avoid both:

* **Bucketed prefix sums.** Rows are partitioned by ``(key, time bucket)``;
  each bucket computes a local running sum and the running sum of all earlier
  buckets is added from a small per-bucket summary, so a hot key is spread
  over as many tasks as it has buckets.
* **Probes.** A range ``[t - L, t]`` is the difference of two prefix values
  taken at probe rows placed at its ends. A probe sorts before (``excl`` upper
  or ``incl`` lower bound) or after the real rows of its instant, which makes
  inclusive and exclusive bounds exact.
* **Look-backs of up to a day** stay within one bucket: it also gets copies of the rows just before
  it, and everything is computed after a single shuffle.
* **Bucketed as-of and next-row lookups** carry the last (or first) row of
  neighbouring buckets through a per-bucket summary in the same way.

Every step is a built-in window, aggregate or equi-join; decimal sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000
DAY = 86_400
SELF = "self"


def _bucketed_running(parts: DataFrame, keys: list[str], order: list[Column], sums: list[str],
                      maxes: list[str] = (), bucket: str = "_b") -> DataFrame:
    """Exclusive running sums/maxima in key order, composed from per-bucket partial results."""
    local = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.repartition(*keys, bucket)
    for n in sums:
        parts = parts.withColumn(f"_ls_{n}", F.sum(f"_c_{n}").over(local))
    for n in maxes:
        parts = parts.withColumn(f"_lm_{n}", F.max(f"_c_{n}").over(local))
    per_bucket = parts.groupBy(*keys, bucket).agg(*[F.sum(f"_c_{n}").alias(f"_bs_{n}") for n in sums],
                                                  *[F.max(f"_c_{n}").alias(f"_bm_{n}") for n in maxes])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, bucket,
                                *[F.sum(f"_bs_{n}").over(earlier).alias(f"_os_{n}") for n in sums],
                                *[F.max(f"_bm_{n}").over(earlier).alias(f"_om_{n}") for n in maxes])
    joined = parts.join(offsets, [*keys, bucket], "left")
    for n in sums:
        joined = joined.withColumn(f"_p_{n}", F.coalesce(F.col(f"_os_{n}"), F.lit(0))
                                   + F.coalesce(F.col(f"_ls_{n}"), F.lit(0)))
    for n in maxes:
        joined = joined.withColumn(f"_p_{n}", F.greatest(F.col(f"_om_{n}"), F.col(f"_lm_{n}")))
    return joined


def time_buckets(rows: DataFrame, keys: list[str], micros: str, lookback_seconds: int, bucket_seconds: int = 86_400,
                 heavy: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` partitioned by ``keys`` and time bucket ``_b``, each bucket with the rows of the look-back before it.

    ``_own`` is false for these copies; their ``heavy`` columns are null. A bucket is at least three look-backs long, so
    copies are few, and whatever looks back no further needs no other bucket.
    """
    size = max(bucket_seconds, 3 * lookback_seconds) * _MICROS
    first = F.floor(F.col(micros) / size)
    last = F.floor((F.col(micros) + lookback_seconds * _MICROS) / size)
    dealt = rows.withColumn("_b0", first).withColumn(
        "_b", F.explode(F.when(F.col(micros).isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(F.sequence(first, last))))
    own = F.col("_b").eqNullSafe(F.col("_b0"))
    return (dealt.select(*[F.when(own, F.col(c)).alias(c) if c in heavy else F.col(c) for c in rows.columns], "_b", own.alias("_own"))
            .repartition(*keys, "_b"))


def range_sums(rows: DataFrame, keys: list[str], ts: str, tiebreak: str, sums: dict[str, Column],
               lower=None, upper: tuple[int, str] | str = SELF,
               bucket_seconds: int = 86_400, where: Column | None = None, maxes: dict[str, Column] | None = None) -> DataFrame:
    """Add, per row, sums of contributions of the same key's rows inside a time range.

    Rows are ordered by ``(ts, tiebreak)``; ``(keys, tiebreak)`` must identify a row.
    ``upper`` is ``SELF`` (rows strictly before this one in that order) or
    ``(offset_seconds, "incl" | "excl")`` meaning ``ts <= t + offset`` or ``ts < t + offset``.
    ``lower`` is ``None`` (unbounded), ``(offset_seconds, "incl" | "excl")`` meaning
    ``ts >= t + offset`` or ``ts > t + offset`` (offsets are usually negative), or a dict
    giving each sum its own lower bound; all sums share one pass over the data: each row brings its
    probes along, and the values read at them meet their row again in one window.
    ``where`` limits which rows receive values (others get null); all rows contribute.

    Ranges that reach back no more than a day are summed after a single shuffle, which carries no probes.
    Only then ``maxes`` may ask for the largest value up to ``upper``: rows before the longest range may
    count in it or not, so callers compare it with their bound.
    """
    lowers = dict(lower) if isinstance(lower, dict) else {n: lower for n in sums}
    bounds = sorted({b for b in lowers.values() if b is not None})
    before, after = -1, 1
    probes = [(f"lo{j}", offset, before if kind == "incl" else after) for j, (offset, kind) in enumerate(bounds)]
    if upper != SELF:
        probes.append(("hi", upper[0], after if upper[1] == "incl" else before))
    reach = max((-offset for _, offset, _ in probes), default=0)
    near = None not in lowers.values() and reach <= DAY and all(offset <= 0 for _, offset, _ in probes)
    if maxes and not near:
        raise ValueError("maxes need ranges of at most a day")
    contributions = {**sums, **(maxes or {})}
    wanted = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    staged = rows.select(F.struct("*").alias("_row"), *keys, F.col(tiebreak).alias("_tb"), wanted.alias("_want"),
                         F.unix_micros(F.col(ts)).alias("_at"),
                         *[(F.coalesce(c, F.lit(0)) if n in sums else c).alias(f"_c_{n}") for n, c in contributions.items()])
    if near:
        staged = time_buckets(staged, keys, "_at", reach, bucket_seconds, heavy=("_row",))
    else:
        staged = staged.withColumn("_own", F.lit(True))

    point = lambda role, offset, side: F.struct(F.lit(role).alias("_role"), F.lit(side).alias("_side"),
                                                (F.col("_at") + offset * _MICROS).alias("_t"))
    own = point("", 0, 0)
    line = staged.select("*", F.inline(F.when(F.col("_want") & F.col("_own"), F.array(own, *[point(*p) for p in probes]))
                                       .otherwise(F.array(own))))
    is_row = F.col("_role") == ""
    nothing = lambda n: F.lit(0 if n in sums else None).cast(line.schema[f"_c_{n}"].dataType)
    parts = line.select(*keys, "_tb", "_want", "_own", "_role", "_side", "_t", F.when(is_row, F.col("_row")).alias("_row"),
                        *[F.when(is_row, F.col(f"_c_{n}")).otherwise(nothing(n)).alias(f"_c_{n}") for n in contributions],
                        F.col("_b") if near else F.floor(F.col("_t") / (bucket_seconds * _MICROS)).alias("_b"))
    order = [F.col("_t"), F.col("_side"), F.col("_tb")]
    if near:
        running = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        done = parts.select("*", *[F.coalesce(F.sum(f"_c_{n}").over(running), F.lit(0)).alias(f"_p_{n}") for n in sums],
                            *[F.max(f"_c_{n}").over(running).alias(f"_p_{n}") for n in maxes or {}])
        same_row = Window.partitionBy(*keys, "_b", "_tb")
    else:
        done = _bucketed_running(parts, keys, order, list(sums))
        same_row = Window.partitionBy(*keys, "_tb")

    at = lambda role, n: F.max(F.when(F.col("_own") & (F.col("_role") == role), F.col(f"_p_{n}"))).over(same_row)
    known = F.col("_want")
    for key in keys:
        known = known & F.col(key).isNotNull()
    values = {n: at("" if upper == SELF else "hi", n) for n in contributions}
    for j, bound in enumerate(bounds):
        values |= {n: values[n] - at(f"lo{j}", n) for n in sums if lowers[n] == bound}
    result = done.select("_row", "_role", "_own", *[F.when(known, value).alias(f"_v_{n}") for n, value in values.items()])
    return result.where(is_row & F.col("_own")).select("_row.*", *[F.col(f"_v_{n}").alias(n) for n in contributions])


def prefix_before(rows: DataFrame, keys: list[str], ts: str, tiebreak: str,
                  sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
                  lookback_seconds: int | None = None, bucket_seconds: int = 86_400) -> DataFrame:
    """Sums (or maxima) over the same key's strictly earlier rows, optionally within a look-back.

    With ``lookback_seconds`` only earlier rows with ``ts >= t - lookback`` count.
    Maxima take no look-back: callers compare the running maximum with the bound.
    """
    out = rows
    if sums:
        lower = (-lookback_seconds, "incl") if lookback_seconds is not None else None
        out = range_sums(out, keys, ts, tiebreak, sums, lower=lower, upper=SELF, bucket_seconds=bucket_seconds)
    if maxes:
        t_us = F.unix_micros(F.col(ts))
        parts = out.select(*keys, F.col(tiebreak).alias("_tb"), t_us.alias("_t"),
                           *[c.alias(f"_c_{n}") for n, c in maxes.items()])
        parts = parts.withColumn("_b", F.floor(F.col("_t") / (bucket_seconds * _MICROS)))
        done = _bucketed_running(parts, keys, [F.col("_t"), F.col("_tb")], [], list(maxes))
        result = done.select(*keys, F.col("_tb").alias(tiebreak), *[F.col(f"_p_{n}").alias(n) for n in maxes])
        out = out.join(result, [*keys, tiebreak], "left")
    return out


def next_in_order(rows: DataFrame, keys: list[str], ts: str, tiebreak: str, carry: list[str],
                  bucket_seconds: int = 86_400, prefix: str = "next_") -> DataFrame:
    """Attach the columns ``carry`` of the same key's next row in ``(ts, tiebreak)`` order.

    ``lead`` runs inside ``(key, bucket)`` partitions; the last row of a bucket
    takes the first row of the key's next non-empty bucket from a per-bucket summary.
    """
    cols = list(dict.fromkeys([ts, tiebreak, *carry]))
    b = F.floor(F.unix_micros(F.col(ts)) / (bucket_seconds * _MICROS))
    staged = rows.withColumn("_b", b).repartition(*keys, "_b")
    w = Window.partitionBy(*keys, "_b").orderBy(ts, tiebreak)
    staged = staged.withColumn("_nx", F.lead(F.struct(*cols)).over(w))
    firsts = staged.groupBy(*keys, "_b").agg(F.min_by(F.struct(*cols), F.struct(ts, tiebreak)).alias("_first"))
    follow = firsts.select(*keys, "_b", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_carry"))
    out = staged.join(follow, [*keys, "_b"], "left").withColumn("_nx", F.coalesce("_nx", "_carry"))
    return out.select(*rows.columns, *[F.col(f"_nx.{c}").alias(prefix + c) for c in cols]).drop("_b")


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, left_key: list[str], right_ts: str,
              right_order: list[str], value: Column, out: str = "asof", bucket_seconds: int = 86_400) -> DataFrame:
    """For each left row, ``value`` of the latest right row with ``right_ts <= left_ts`` (same ``by``).

    Left and right rows are unioned into one time line per ``by`` and bucket; each
    bucket starts with the last right row of all earlier buckets, taken from a
    small per-bucket summary, and a running ``last(ignorenulls)`` carries the
    current right row to every left row. No inequality join is planned.
    ``left_key`` identifies a left row; the result is joined back on it.
    """
    b_us = bucket_seconds * _MICROS
    r_val = F.struct(value.alias("v"), F.struct(*[F.col(c) for c in [right_ts, *right_order]]).alias("o"))
    r_rows = right.select(*by, F.unix_micros(right_ts).alias("_t"), F.lit(0).alias("_side"),
                          F.lit(None).cast(left.select(F.struct(*left_key).alias("k")).schema["k"].dataType).alias("_lk"),
                          r_val.alias("_r"))
    l_rows = left.select(*by, F.unix_micros(left_ts).alias("_t"), F.lit(1).alias("_side"),
                         F.struct(*left_key).alias("_lk"), F.lit(None).cast(r_rows.schema["_r"].dataType).alias("_r"))
    line = l_rows.unionByName(r_rows).withColumn("_b", F.floor(F.col("_t") / b_us))
    per_bucket = (line.where(F.col("_side") == 0).groupBy(*by, "_b")
                  .agg(F.max_by("_r", F.col("_r.o")).alias("_last")))
    keys = line.select(*by, "_b").distinct()
    carry = (keys.join(per_bucket, [*by, "_b"], "left")
             .select(*by, "_b", F.last("_last", ignorenulls=True).over(
                 Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_in")))
    carried = carry.where(F.col("_in").isNotNull()).select(
        *by, (F.col("_b") * b_us - 1).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(r_rows.schema["_lk"].dataType).alias("_lk"), F.col("_in").alias("_r"), "_b")
    full = line.unionByName(carried).repartition(*by, "_b")
    ordering = [F.col("_t"), F.col("_side"), F.col("_r.o")]
    w = Window.partitionBy(*by, "_b").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    found = (full.withColumn("_cur", F.last("_r", ignorenulls=True).over(w))
             .where(F.col("_side") == 1).select(*[F.col(f"_lk.{k}").alias(k) for k in left_key],
                                                F.col("_cur.v").alias(out)))
    return left.join(found, left_key, "left")
