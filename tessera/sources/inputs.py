"""Cleaned inputs shared by many jobs.

The raw tables carry redeliveries (exact repeated rows), stray spaces and odd
case. Each helper here removes repeats by the table's identifying key (rows
equal in that key are whole-row copies) and normalises the text columns the
jobs group or compare on. ``dropDuplicates`` on a key plans as a hash
aggregate with a map-side partial phase, so a hot key is collapsed before the
shuffle instead of being sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import norm_lower, norm_upper

# Identifying key of each raw table: rows equal in it are copies of one record.
COPY_KEYS = {
    "purchases": ["transaction_id"],
    "payments": ["transaction_id"],
    "user_events": ["event_id"],
    "trades": ["trade_id"],
    "market_orders": ["order_id", "status"],
}


def distinct_rows(df: DataFrame, table: str | None = None) -> DataFrame:
    """One row per record: by the table's copy key when known, else whole rows."""
    key = COPY_KEYS.get(table or "")
    return df.dropDuplicates(key) if key else df.distinct()


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """Distinct purchase lines, every line kept (null amounts included)."""
    return distinct_rows(purchases, "purchases")


def sales_lines(purchases: DataFrame) -> DataFrame:
    """Counted sales lines: distinct, with an amount, category and location normalised.

    Row filters run before the de-duplication: copies of a record are equal in
    every column, so filtering first gives the same rows while the predicate
    reaches the Parquet scan and less data is shuffled.
    """
    return purchase_lines(purchases.where(F.col("total_amount").isNotNull())
                          .withColumn("category", norm_lower("category"))
                          .withColumn("customer_location", norm_lower("customer_location")))


def distinct_payments(payments: DataFrame) -> DataFrame:
    return distinct_rows(payments, "payments")


def customer_payments(payments: DataFrame) -> DataFrame:
    """Distinct payments of known customers, category normalised, status upper-cased."""
    return (distinct_payments(payments.where(F.col("customer_id").isNotNull()))
            .withColumn("category", norm_lower("category"))
            .withColumn("status_norm", norm_upper("status")))


def distinct_events(user_events: DataFrame) -> DataFrame:
    """Distinct web events with ``event_type`` trimmed and lower-cased."""
    return (distinct_rows(user_events, "user_events")
            .withColumn("event_type", norm_lower("event_type")))


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with symbol and side trimmed and upper-cased."""
    return (distinct_rows(trades, "trades")
            .withColumn("symbol", norm_upper("symbol"))
            .withColumn("side", norm_upper("side")))


def priced_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with a price and a positive quantity."""
    return distinct_trades(trades.where(F.col("price").isNotNull() & (F.col("quantity") > 0)))


def distinct_orders(market_orders: DataFrame) -> DataFrame:
    """Distinct order events with text columns trimmed and upper-cased."""
    df = distinct_rows(market_orders, "market_orders")
    for c in ("symbol", "side", "order_type", "status"):
        df = df.withColumn(c, norm_upper(c))
    return df


def notional(quantity: str = "quantity", price: str = "price"):
    """quantity × price at full precision for decimal(18,8) inputs."""
    return (F.col(quantity) * F.col(price)).cast("decimal(37,16)")
