"""Payment fraud rules, spending limits and notices as window and aggregate expressions.

Inputs are the payments of ``tessera.sources.inputs.customer_payments``
(distinct, known customer, category trimmed and lower-cased, ``status_norm``
upper-cased). A customer's payments are ordered by ``(event_ts, transaction_id)``
on event time. "History" means the customer's strictly earlier COMPLETED
payments, read from the input status, so every payment gets a verdict no matter
what earlier verdicts were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import norm_upper
from tessera.operators.sequence import SELF, prefix_before, range_sums

KEY, TS, ID, AMT = "customer_id", "event_ts", "transaction_id", "amount"
DAY = 86_400

# Category words of the merchant stage (substring match on the lower-cased category).
RISKY_MERCHANT_WORDS = ("gambling", "cryptocurrency", "cash advance", "money transfer")
# Category words that mark a foreign payment.
FOREIGN_WORDS = ("international", "foreign")

# Stage names of the cascade in the order they run.
CASCADE_STAGES = ("VELOCITY", "AMOUNT", "PATTERN", "GEOGRAPHICAL", "BEHAVIORAL", "MERCHANT")
DETECTION_CONFIDENCE = 0.95


def _completed() -> Column:
    return F.col("status_norm") == "COMPLETED"


def _contains_any(c: Column, words) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(c.contains(w), F.lit(False))
    return out


def is_foreign(category: str = "category") -> Column:
    return _contains_any(F.col(category), FOREIGN_WORDS)


def history_counts(tx: DataFrame, lookback_days: int, counts: dict[str, Column]) -> DataFrame:
    """For each payment, count earlier COMPLETED payments matching each predicate in the look-back."""
    contributions = {n: F.when(_completed() & p, F.lit(1)).otherwise(F.lit(0)) for n, p in counts.items()}
    return prefix_before(tx, [KEY], TS, ID, sums=contributions, lookback_seconds=lookback_days * DAY)


def fraud_high_value(tx: DataFrame, threshold=10_000, lookback_days: int = 90) -> DataFrame:
    out = history_counts(tx, lookback_days, {"prior_high": F.col(AMT) > threshold})
    return out.withColumn("flagged", F.coalesce(F.col(AMT) > threshold, F.lit(False)) & (F.col("prior_high") == 0))


def fraud_card_testing(tx: DataFrame, small=10, large=1000, within_minutes: int = 10) -> DataFrame:
    """Flag a large payment following a tiny one of the same customer within minutes.

    The latest earlier tiny payment is the running maximum of tiny payments'
    times; it qualifies when it lies within the look-back.
    """
    small_ts = F.when(F.col(AMT) <= small, F.unix_micros(TS))
    out = prefix_before(tx, [KEY], TS, ID, maxes={"_last_small": small_ts}, bucket_seconds=3_600)
    recent = F.col("_last_small") >= F.unix_micros(TS) - within_minutes * 60 * 1_000_000
    return (out.withColumn("last_small_ts", F.when(recent, F.timestamp_micros("_last_small")))
            .withColumn("flagged", F.coalesce(F.col(AMT) > large, F.lit(False)) & F.col("last_small_ts").isNotNull())
            .drop("_last_small"))


def fraud_repetition(tx: DataFrame, min_run: int = 6, gap_seconds: int = 3_600) -> DataFrame:
    """Position of each payment in its run of equal amount and category with gaps under an hour.

    Payments are dealt by day as well. One row per group and day says when its last payment was and how many belong to
    a run still open at its end, so runs go on over midnight and a customer with most payments is spread over tasks.
    """
    group = [KEY, AMT, "_category"]
    rows = (tx.where(F.col(KEY).isNotNull() & F.col(AMT).isNotNull()).withColumn("_day", F.to_date(TS))
            .withColumn("_category", F.coalesce(F.concat(F.lit("="), "category"), F.lit(""))).repartition(*group, "_day"))
    days = Window.partitionBy(*group).orderBy("_day")
    lasts = (rows.groupBy(*group, "_day").agg(F.max(TS).alias("_end"))
             .select(*group, "_day", F.lag("_end").over(days).alias("_carried_ts")))
    w = Window.partitionBy(*group, "_day").orderBy(TS, ID)
    gap = F.unix_micros(TS) - F.unix_micros(F.coalesce(F.lag(TS).over(w), "_carried_ts"))
    placed = (rows.join(lasts, [*group, "_day"]).withColumn("_at", F.row_number().over(w))
              .withColumn("_start", F.when(gap.isNull() | (gap >= gap_seconds * 1_000_000), F.col("_at"))))
    # A day without a start adds all its payments to the open run; otherwise the run counts from the last start.
    counted = F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.last(F.col("_total") - F.col("_n") + F.col("_last_start") - 1, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    open_runs = (placed.groupBy(*group, "_day").agg(F.count(F.lit(1)).alias("_n"), F.max("_start").alias("_last_start"))
                 .withColumn("_total", F.sum("_n").over(days)).select(*group, "_day", (counted - opened).alias("_open")))
    since = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    position = F.when(since.isNotNull(), F.col("_at") - since + 1).otherwise(F.col("_at") + F.col("_open"))
    return (placed.join(open_runs, [*group, "_day"]).withColumn("run_position", position)
            .withColumn("flagged", F.col("run_position") >= min_run)
            .drop("_category", "_day", "_carried_ts", "_at", "_start", "_open"))


def fraud_night(tx: DataFrame, night_before_hour: int = 6, min_amount=1000, max_prior: int = 5,
                lookback_days: int = 30) -> DataFrame:
    night = F.hour(TS) < night_before_hour
    out = history_counts(tx, lookback_days, {"prior_night": night})
    return out.withColumn("flagged", night & F.coalesce(F.col(AMT) > min_amount, F.lit(False))
                          & (F.col("prior_night") <= max_prior))


def fraud_first_foreign(tx: DataFrame, lookback_days: int = 90) -> DataFrame:
    out = history_counts(tx, lookback_days, {"prior_foreign": is_foreign()})
    return out.withColumn("flagged", is_foreign() & (F.col("prior_foreign") == 0))


def amount_outlier(sigmas: float = 3.0) -> tuple[Column, Column, Column]:
    """Mean, sample deviation, and whether the amount exceeds the mean by more than ``sigmas`` deviations.

    Reads count ``_n``, sum ``_s1`` and sum of squares ``_s2`` of earlier amounts. Differences are taken on exact
    decimals before anything becomes a double, so an amount equal to a constant history is no outlier.
    """
    n = F.col("_n")
    distance = (n * F.col(AMT) - F.col("_s1")).cast("double")
    spread = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    sd = F.when(n > 1, F.sqrt(spread / (n * (n - 1))))
    above = (distance > 0) & (distance * distance * (n - 1) > sigmas ** 2 * n * spread)
    return F.when(n > 0, F.col("_s1").cast("double") / n), sd, F.coalesce(above, F.lit(False))


def fraud_three_sigma(tx: DataFrame, min_history: int = 10, sigmas: float = 3.0, lookback_days: int = 30) -> DataFrame:
    """Flag amounts above the 30-day history mean plus three sample standard deviations.

    Count, sum and sum of squares of history amounts are exact decimal prefix
    differences; mean and deviation follow from them.
    """
    ok = _completed() & F.col(AMT).isNotNull()
    x = F.col(AMT).cast("decimal(18,2)")
    sums = {"_n": F.when(ok, F.lit(1)).otherwise(F.lit(0)),
            "_s1": F.when(ok, x).otherwise(F.lit(0)),
            "_s2": F.when(ok, (x * x).cast("decimal(38,4)")).otherwise(F.lit(0))}
    out = prefix_before(tx, [KEY], TS, ID, sums=sums, lookback_seconds=lookback_days * DAY)
    mean, sd, above = amount_outlier(sigmas)
    return (out.withColumn("history_count", F.col("_n").cast("bigint"))
            .withColumn("history_mean", mean).withColumn("history_stddev", sd)
            .withColumn("flagged", (F.col("_n") > min_history) & above)
            .drop("_n", "_s1", "_s2"))


def fraud_merchant(tx: DataFrame, min_amount=5000) -> DataFrame:
    return tx.where((F.col(AMT) > min_amount) & _contains_any(F.col("category"), RISKY_MERCHANT_WORDS))


def fraud_velocity(tx: DataFrame, per_minute: int = 10, per_hour: int = 50, hour_amount=50_000) -> DataFrame:
    """Three chained counters in clock-minute and clock-hour buckets.

    Rows are hash-partitioned once by (customer, hour); the minute counter's
    partitioning (customer, hour, minute) is finer, so all three windows reuse
    that single shuffle and a hot customer is split by hour.
    """
    hour = F.date_trunc("hour", TS)
    minute = F.date_trunc("minute", TS)
    staged = tx.withColumn("_h", hour).withColumn("_m", minute).repartition(KEY, "_h")
    w_min = Window.partitionBy(KEY, "_h", "_m").orderBy(TS, ID).rowsBetween(Window.unboundedPreceding, 0)
    w_hour = Window.partitionBy(KEY, "_h").orderBy(TS, ID).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("minute_count", F.count(F.lit(1)).over(w_min))
    pass1 = F.col("minute_count") <= per_minute
    staged = staged.withColumn("_hc", F.sum(F.when(pass1, 1).otherwise(0)).over(w_hour))
    staged = staged.withColumn("hour_count", F.when(pass1, F.col("_hc")))
    pass2 = pass1 & (F.col("hour_count") <= per_hour)
    staged = staged.withColumn("_ha", F.sum(F.when(pass2, F.coalesce(F.col(AMT), F.lit(0)))
                                            .otherwise(F.lit(0))).over(w_hour))
    staged = staged.withColumn("hour_amount", F.when(pass2, F.col("_ha")))
    flag = (F.when(~pass1, "MINUTE").when(F.col("hour_count") > per_hour, "HOUR")
            .when(F.col("hour_amount") > hour_amount, "AMOUNT"))
    return staged.withColumn("flag", flag).drop("_h", "_m", "_hc", "_ha")


def history_flags(tx: DataFrame) -> DataFrame:
    """The high-value, night, first-foreign and three-sigma flags from one shared history pass.

    All four read the customer's earlier COMPLETED payments, with 90- and
    30-day look-backs; one ``range_sums`` call computes their counts and sums
    together, so the payments are shuffled and sorted once for all of them.
    """
    done = _completed()
    ok = done & F.col(AMT).isNotNull()
    x = F.col(AMT).cast("decimal(18,2)")
    night = F.hour(TS) < 6
    one = F.lit(1)
    sums = {"prior_high": F.when(done & (F.col(AMT) > 10_000), one).otherwise(0),
            "prior_foreign": F.when(done & is_foreign(), one).otherwise(0),
            "prior_night": F.when(done & night, one).otherwise(0),
            "_n": F.when(ok, one).otherwise(0),
            "_s1": F.when(ok, x).otherwise(F.lit(0)),
            "_s2": F.when(ok, (x * x).cast("decimal(38,4)")).otherwise(F.lit(0))}
    d90, d30 = (-90 * DAY, "incl"), (-30 * DAY, "incl")
    lowers = {"prior_high": d90, "prior_foreign": d90, "prior_night": d30, "_n": d30, "_s1": d30, "_s2": d30}
    out = range_sums(tx, [KEY], TS, ID, sums, lower=lowers, upper=SELF)
    big = F.coalesce(F.col(AMT) > 10_000, F.lit(False))
    return out.select(
        ID, (big & (F.col("prior_high") == 0)).alias("high_value"),
        (night & F.coalesce(F.col(AMT) > 1000, F.lit(False)) & (F.col("prior_night") <= 5)).alias("night"),
        (is_foreign() & (F.col("prior_foreign") == 0)).alias("foreign"),
        ((F.col("_n") > 10) & amount_outlier()[2]).alias("three_sigma"))


def _yes(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def fraud_cascade(tx: DataFrame) -> DataFrame:
    """Run the six stages; the first stage that fires names the fraud type.

    Each stage is computed once over all payments and the verdict takes the
    first hit in stage order, which equals running the stages one after the
    other and stopping a payment at its first hit: counters inside the velocity
    stage already exclude payments stopped by an earlier counter, and the
    history-based stages read the input status rather than earlier verdicts.
    """
    cols = [KEY, TS, ID, AMT, "category", "status_norm"]
    base = tx.select(*cols)
    vel = fraud_velocity(base).select(ID, F.col("flag").isNotNull().alias("velocity"))
    ct = fraud_card_testing(base).select(ID, F.col("flagged").alias("card_testing"))
    rep = fraud_repetition(base).select(ID, F.col("flagged").alias("repetition"))
    out = base
    for part in (vel, history_flags(base), ct, rep):
        out = out.join(part, ID, "left")
    mer = (F.col(AMT) > 5000) & _contains_any(F.col("category"), RISKY_MERCHANT_WORDS)
    stage = (F.when(_yes("velocity"), "VELOCITY")
             .when(_yes("high_value") | _yes("card_testing"), "AMOUNT")
             .when(_yes("repetition") | _yes("night"), "PATTERN")
             .when(_yes("foreign"), "GEOGRAPHICAL")
             .when(_yes("three_sigma"), "BEHAVIORAL")
             .when(F.coalesce(mer, F.lit(False)), "MERCHANT"))
    return (out.withColumn("fraud_type", F.concat(stage, F.lit("_FRAUD")))
            .withColumn("confidence", F.when(stage.isNotNull(), F.lit(DETECTION_CONFIDENCE))))


def spending_limit_alerts(tx: DataFrame, accounts: DataFrame, default_daily="5000", default_monthly="50000") -> DataFrame:
    """Alert when earlier completed spend of the day or month plus this payment passes a limit.

    The day total is a running sum in (customer, day) partitions; the month
    total composes those day partitions with the totals of earlier days.
    """
    ok = F.when(_completed() & F.col(AMT).isNotNull(), F.col(AMT)).otherwise(F.lit(0))
    dated = tx.withColumn("_day", F.to_date(TS)).withColumn("_month", F.date_trunc("month", TS))
    with_day = prefix_before(dated, [KEY, "_day"], TS, ID, sums={"day_total": ok}, bucket_seconds=DAY)
    with_month = prefix_before(with_day, [KEY, "_month"], TS, ID, sums={"month_total": ok}, bucket_seconds=DAY)
    limits = accounts.select(F.col("account_id").alias(KEY), "daily_limit", "monthly_limit",
                             F.lit(True).alias("_known"))
    joined = with_month.join(limits, KEY, "left")
    daily = F.when(F.col("_known"), F.col("daily_limit")).otherwise(F.lit(default_daily).cast("decimal(15,2)"))
    monthly = F.when(F.col("_known"), F.col("monthly_limit")).otherwise(F.lit(default_monthly).cast("decimal(15,2)"))
    kinds = F.array(
        F.when(F.col("day_total") + F.col(AMT) > daily,
               F.struct(F.lit("DAILY").alias("limit_kind"), F.col("day_total").cast("decimal(25,2)").alias("prior_total"),
                        daily.alias("limit_value"))),
        F.when(F.col("month_total") + F.col(AMT) > monthly,
               F.struct(F.lit("MONTHLY").alias("limit_kind"),
                        F.col("month_total").cast("decimal(25,2)").alias("prior_total"),
                        monthly.alias("limit_value"))))
    return (joined.where(F.col(AMT).isNotNull())
            .select(ID, KEY, AMT, F.explode(F.filter(kinds, lambda s: s.isNotNull())).alias("a"))
            .select(ID, KEY, "a.limit_kind", "a.prior_total", AMT, "a.limit_value"))


def transaction_notices(tx: DataFrame, large=5000) -> DataFrame:
    """One row per reason: large amount, foreign category, or first completed use of a category.

    The first completed payment per customer and category is one small aggregate, so a customer with
    very many payments is spread over tasks.
    """
    order = F.struct(TS, ID)
    firsts = tx.where(_completed() & F.col("category").isNotNull()).groupBy(KEY, "category").agg(F.min(order).alias("_first"))
    seen = tx.join(firsts, [KEY, "category"], "left")
    reasons = F.array(
        F.when(F.col(AMT) > large, F.lit("LARGE_TRANSACTION")),
        F.when(is_foreign(), F.lit("FOREIGN_TRANSACTION")),
        F.when(F.col("category").isNotNull() & (F.col("_first").isNull() | (order <= F.col("_first"))), F.lit("NEW_CATEGORY")))
    return seen.select(ID, KEY, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def suspicious_vs_average(tx: DataFrame, as_of, factor: int = 5, hours: int = 24) -> DataFrame:
    """Recent payments above ``factor`` times the customer's all-time mean (2 places)."""
    valid = tx.where(F.col(AMT).isNotNull())
    means = valid.groupBy(KEY).agg(F.round(F.avg(AMT), 2).alias("customer_avg"))
    end = F.lit(as_of).cast("timestamp")
    recent = valid.where((F.col(TS) >= end - F.expr(f"INTERVAL {hours} HOURS")) & (F.col(TS) < end))
    return (recent.join(means, KEY).where(F.col(AMT) > factor * F.col("customer_avg")))


def fraud_rule_quality(detections: DataFrame, payments: DataFrame) -> DataFrame:
    """Precision and recall of every fraud type, and of all together, against the investigated payments.

    A payment counts once for a type however often it was detected. Payments that nobody investigated
    count as flagged only. The row for all types is there even when nothing was flagged.
    """
    flags = detections.select(ID, norm_upper("fraud_type").alias("fraud_type")).distinct()
    flagged = flags.join(payments.select(ID, "is_fraud"), ID)
    fraud = F.col("is_fraud") == 1
    counts = [F.count(F.lit(1)).alias("flagged"), F.count(F.when(fraud, 1)).alias("confirmed"),
              F.count(F.when(F.col("is_fraud") == 0, 1)).alias("refuted")]
    each = flagged.groupBy(F.lit("type").alias("level"), "fraud_type").agg(*counts)
    together = (flagged.dropDuplicates([ID]).agg(*counts)
                .select(F.lit("all").alias("level"), F.lit("ALL").alias("fraud_type"), "flagged", "confirmed", "refuted"))
    known = payments.agg(F.count(F.when(fraud, 1)).alias("_known"))
    share = lambda part, whole: F.when(whole > 0, part / whole)
    return (each.unionByName(together).crossJoin(known)
            .withColumn("precision", share(F.col("confirmed"), F.col("confirmed") + F.col("refuted")))
            .withColumn("recall", share(F.col("confirmed"), F.col("_known"))).drop("_known"))
