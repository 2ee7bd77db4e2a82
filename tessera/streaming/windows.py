"""Windowed stream metrics that run unchanged on a batch or a streaming DataFrame.

Windows are epoch-aligned and half-open (``pyspark.sql.functions.window``).
On a stream each transform sets a watermark on event time first; the delay is
the lateness the job tolerates (payments arrive up to hours late, so the
default is generous) and bounds the state kept per window. On a batch the
watermark is a no-op and every row counts. Repeated deliveries are removed with
``dropDuplicatesWithinWatermark`` on streams and ``dropDuplicates`` on batches.
Distinct counts use ``size(collect_set(...))``, which streaming aggregation
accepts, or a DataSketches HLL sketch where exact state would be too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import norm_lower, norm_upper

LATE = "6 hours"


def watermarked(df: DataFrame, ts: str, delay: str = LATE) -> DataFrame:
    return df.withWatermark(ts, delay) if df.isStreaming else df


def deduped(df: DataFrame, key: list[str], ts: str, delay: str = LATE) -> DataFrame:
    """One row per key: within the watermark on streams, exactly on batches."""
    if df.isStreaming:
        return df.withWatermark(ts, delay).dropDuplicatesWithinWatermark(key)
    return df.dropDuplicates(key)


def each_payment(tx: DataFrame) -> DataFrame:
    """Distinct payments for results without windows. A stream passes whole: ``stores.run_once`` removes its repeats,
    and no watermark drops what comes late."""
    return tx if tx.isStreaming else tx.dropDuplicates(["transaction_id"])


def _bounds(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end")).drop("window"))


# --- payments --------------------------------------------------------------------

def payment_windows(tx: DataFrame, size: str, delay: str = LATE) -> DataFrame:
    """Per customer and tumbling window: count, amount total, methods, cities and largest amount."""
    rows = deduped(tx, ["transaction_id"], "event_ts", delay).where(F.col("customer_id").isNotNull())
    agg = (rows.groupBy("customer_id", F.window("event_ts", size))
           .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                F.size(F.collect_set("payment_method")).cast("bigint").alias("payment_methods"),
                F.size(F.collect_set(norm_lower("location.city"))).cast("bigint").alias("locations"),
                F.max("amount").alias("max_amount")))
    return _bounds(agg)


def windowed_fraud_alerts(tx: DataFrame, delay: str = LATE) -> DataFrame:
    """First matching alert per customer and five-minute window, with a severity score."""
    w = payment_windows(tx, "5 minutes", delay)
    n, total = F.col("txn_count"), F.coalesce(F.col("total_amount"), F.lit(0))
    alert = (F.when(n > 10, "HIGH_FREQUENCY").when(total > 10_000, "HIGH_VOLUME")
             .when(F.col("payment_methods") > 2, "MULTIPLE_PAYMENT_METHODS")
             .when(F.col("locations") > 1, "MULTIPLE_LOCATIONS")
             .when(F.col("max_amount") > 5000, "HIGH_AMOUNT"))
    score = (F.when(n > 20, 10).when(total > 20_000, 9).when(n > 15, 8).when(total > 15_000, 7)
             .when(n > 10, 6).otherwise(5))
    return w.withColumn("alert_type", alert).where(F.col("alert_type").isNotNull()).withColumn("score", score)


def burst_alerts(tx: DataFrame, limit: int = 10, delay: str = LATE) -> DataFrame:
    rows = deduped(tx, ["transaction_id"], "event_ts", delay).where(F.col("customer_id").isNotNull())
    agg = _bounds(rows.groupBy("customer_id", F.window("event_ts", "5 minutes"))
                  .agg(F.count(F.lit(1)).alias("txn_count")))
    return (agg.where(F.col("txn_count") > limit)
            .withColumn("alert_type", F.lit("POTENTIAL_FRAUD")).withColumn("severity", F.lit("CRITICAL")))


def hourly_spending(tx: DataFrame, delay: str = LATE) -> DataFrame:
    rows = deduped(tx, ["transaction_id"], "event_ts", delay).where(F.col("customer_id").isNotNull())
    return _bounds(rows.groupBy("customer_id", F.window("event_ts", "1 hour"))
                   .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("txn_count")))


def spending_alerts(hourly: DataFrame, threshold=50_000) -> DataFrame:
    return (hourly.where(F.col("total_amount") > threshold)
            .withColumn("alert_type", F.lit("EXCESSIVE_SPENDING")).withColumn("severity", F.lit("HIGH")))


def category_window_counts(tx: DataFrame, delay: str = LATE) -> DataFrame:
    rows = deduped(tx, ["transaction_id"], "event_ts", delay)
    return _bounds(rows.groupBy(F.window("event_ts", "30 minutes"), norm_lower("category").alias("category"))
                   .agg(F.count(F.lit(1)).alias("txn_count")))


def high_value_alerts(tx: DataFrame, threshold=10_000) -> DataFrame:
    """Stateless alert per payment above the threshold; the id is a hash of the transaction id."""
    rows = each_payment(tx)
    return (rows.where(F.col("amount") > threshold)
            .withColumn("alert_id", F.concat(F.lit("hv-"), F.sha2(F.col("transaction_id"), 256).substr(1, 24)))
            .withColumn("alert_type", F.lit("HIGH_VALUE_TRANSACTION")).withColumn("severity", F.lit("HIGH")))


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Latest state of each account by ``updated_at`` (the changelog's table view)."""
    latest = F.max_by(F.struct(*[c for c in accounts.columns if c != "account_id"]), "updated_at")
    return accounts.groupBy("account_id").agg(latest.alias("s")).select("account_id", "s.*")


def stream_table_join(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich each payment with its customer's current tier and points (stream-static join)."""
    rows = each_payment(tx)
    state = current_accounts(accounts).select(F.col("account_id").alias("customer_id"), "tier", "loyalty_points")
    return rows.join(state, "customer_id")


def window_state_range(windows: DataFrame, as_of, span_hours: int = 24) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    inside = windows.where((F.col("window_start") >= end - F.expr(f"INTERVAL {span_hours} HOURS"))
                           & (F.col("window_start") < end))
    return (inside.groupBy("customer_id")
            .agg(F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("window_count"),
                 F.sort_array(F.collect_list("window_start")).alias("window_starts")))


def window_state_top(windows: DataFrame, as_of, k: int = 10, span_hours: int = 24) -> DataFrame:
    totals = window_state_range(windows, as_of, span_hours)
    order = [F.desc_nulls_last("total_amount"), F.asc("customer_id")]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# --- web events --------------------------------------------------------------------

def event_rate_metrics(events: DataFrame, delay: str = LATE) -> DataFrame:
    rows = deduped(events, ["event_id"], "event_ts", delay).withColumn("event_type", norm_lower("event_type"))
    agg = (rows.groupBy(F.window("event_ts", "1 minute"), "event_type", "source")
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.size(F.collect_set("user_id")).cast("bigint").alias("unique_users"),
                F.size(F.collect_set("session_id")).cast("bigint").alias("unique_sessions")))
    return (_bounds(agg).withColumn("events_per_second", F.col("event_count") / F.lit(60.0))
            .withColumn("events_per_user", F.when(F.col("unique_users") > 0,
                                                  F.col("event_count") / F.col("unique_users"))))


def session_metrics(events: DataFrame, delay: str = LATE) -> DataFrame:
    """Sliding ten-minute windows every minute per user and session."""
    rows = deduped(events, ["event_id"], "event_ts", delay).withColumn("event_type", norm_lower("event_type"))
    agg = (rows.groupBy(F.window("event_ts", "10 minutes", "1 minute"), "user_id", "session_id")
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.size(F.collect_set("event_type")).cast("bigint").alias("distinct_types"),
                F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))
    secs = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000))
    return _bounds(agg).withColumn("duration_minutes", secs / F.lit(60.0))


def approx_window_users(events: DataFrame, lg_k: int = 12, delay: str = LATE) -> DataFrame:
    """Exact event counts and sketched distinct users per minute and type.

    The HLL sketch keeps a few KB per window instead of every user id; it is
    exact while a window holds few users and within about 2% beyond.
    """
    rows = deduped(events, ["event_id"], "event_ts", delay).withColumn("event_type", norm_lower("event_type"))
    agg = (rows.groupBy(F.window("event_ts", "1 minute"), "event_type")
           .agg(F.count(F.lit(1)).alias("event_count"), F.hll_sketch_agg("user_id", lg_k).alias("sk")))
    return _bounds(agg).withColumn("approx_users", F.hll_sketch_estimate("sk")).drop("sk")


# --- market ----------------------------------------------------------------------------

def clean_trade_stream(trades: DataFrame, delay: str = LATE) -> DataFrame:
    rows = deduped(trades, ["trade_id"], "trade_ts", delay)
    return (rows.withColumn("symbol", norm_upper("symbol")).withColumn("side", norm_upper("side"))
            .where(F.col("price").isNotNull() & (F.col("quantity") > 0)))


def trade_candles(trades: DataFrame, size: str = "1 minute", delay: str = LATE) -> DataFrame:
    """OHLC candles per symbol; open and close are ordered by (trade_ts, trade_id)."""
    rows = clean_trade_stream(trades, delay)
    key = F.struct("trade_ts", "trade_id")
    agg = (rows.groupBy("symbol", F.window("trade_ts", size))
           .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("quantity").alias("volume"),
                F.sum(F.col("quantity").cast("double") * F.col("price").cast("double")).alias("notional"),
                F.min_by("price", key).alias("open"), F.max("price").alias("high"),
                F.min("price").alias("low"), F.max_by("price", key).alias("close"),
                F.avg(F.col("price").cast("double")).alias("avg_price"),
                F.stddev_samp(F.col("price").cast("double")).alias("price_stddev")))
    out = _bounds(agg).withColumn("price_change", F.col("close") - F.col("open"))
    return out.withColumn("change_pct", F.when(F.col("open") > 0,
                                               F.lit(100.0) * F.col("price_change").cast("double")
                                               / F.col("open").cast("double")).otherwise(F.lit(0.0)))


def volume_buckets(trades: DataFrame, delay: str = LATE) -> DataFrame:
    rows = clean_trade_stream(trades, delay)
    agg = (rows.groupBy("symbol", F.window("trade_ts", "1 minute"))
           .agg(F.sum((F.col("quantity") * F.col("price")).cast("double")).alias("notional"),
                F.count(F.lit(1)).alias("trade_count"), F.avg(F.col("quantity").cast("double")).alias("avg_size")))
    v = F.col("notional")
    level = (F.when(v > 1_000_000, "VERY_HIGH").when(v > 500_000, "HIGH").when(v > 100_000, "MEDIUM")
             .otherwise("LOW"))
    return _bounds(agg).withColumn("level", level).withColumn("alert", F.col("level").isin("VERY_HIGH", "HIGH"))


def order_imbalance(orders: DataFrame, delay: str = LATE) -> DataFrame:
    """Buy against sell pressure of newly opened orders per symbol and 30 seconds."""
    rows = deduped(orders, ["order_id", "status"], "event_ts", delay)
    rows = (rows.where(norm_upper("status") == "OPEN").withColumn("symbol", norm_upper("symbol"))
            .withColumn("side", norm_upper("side")))
    buy, sell = F.col("side") == "BUY", F.col("side") == "SELL"
    value = (F.col("quantity") * F.col("price")).cast("double")
    agg = (rows.groupBy("symbol", F.window("event_ts", "30 seconds"))
           .agg(F.sum(F.when(buy, F.col("quantity"))).alias("buy_quantity"),
                F.sum(F.when(sell, F.col("quantity"))).alias("sell_quantity"),
                F.sum(F.when(buy, value)).alias("buy_value"), F.sum(F.when(sell, value)).alias("sell_value"),
                F.count_if(buy).alias("buy_count"), F.count_if(sell).alias("sell_count"),
                F.avg(F.when(buy, F.col("price").cast("double"))).alias("avg_buy_price"),
                F.avg(F.when(sell, F.col("price").cast("double"))).alias("avg_sell_price")))
    bq, sq = F.coalesce("buy_quantity", F.lit(0)), F.coalesce("sell_quantity", F.lit(0))
    ratio = (F.when(bq == 0, F.lit(None).cast("double")).when(sq == 0, F.lit(999.0))
             .otherwise(bq.cast("double") / sq.cast("double")))
    return (_bounds(agg).withColumn("buy_sell_ratio", ratio)
            .withColumn("pressure", F.coalesce("buy_value", F.lit(0.0)) - F.coalesce("sell_value", F.lit(0.0))))
