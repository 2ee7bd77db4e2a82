"""Decode message-bus records (topic, partition, offset, key, JSON value, broker time).

The decoders are column expressions over the raw record table, so the same
code runs on a stored topic dump, a file stream or a Kafka source
(``value`` cast to string). Payload text is parsed once into a VARIANT and
fields are read from it by path; numbers that arrive quoted are cast, and
a record that is not a JSON object simply yields no typed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import blank, json_number, json_object, json_scalar_text, json_text

ORIGIN = ["topic", "kafka_partition", "kafka_offset"]
MAX_PAYMENT = 1_000_000


def _trimmed(v, path: str):
    return F.trim(json_scalar_text(v, path))


def decode_payments(raw: DataFrame, topic: str = "transactions") -> DataFrame:
    """Typed payment candidates with ``error`` = first failed rule (null for a valid message)."""
    rows = raw.where(F.col("topic") == topic).withColumn("_v", json_object("message_value"))
    v = F.col("_v")
    amount = json_scalar_text(v, "$.amount").try_cast("decimal(38,10)")
    decoded = rows.select(
        *ORIGIN, "message_value", "broker_ts", v.alias("_v"),
        _trimmed(v, "$.transaction_id").alias("transaction_id"),
        _trimmed(v, "$.customer_id").alias("customer_id"),
        amount.alias("_amount"),
        _trimmed(v, "$.currency").alias("currency"),
        _trimmed(v, "$.category").alias("category"),
        _trimmed(v, "$.merchant_id").alias("merchant_id"),
        F.try_to_timestamp(F.trim(json_scalar_text(v, "$.timestamp"))).alias("event_ts"),
        _trimmed(v, "$.status").alias("status"),
        _trimmed(v, "$.payment_method").alias("payment_method"))
    error = (F.when(F.col("_v").isNull(), "not_a_json_object")
             .when(blank("transaction_id"), "missing_transaction_id")
             .when(blank("customer_id"), "missing_customer_id")
             .when(blank("category"), "missing_category")
             .when(F.col("_amount").isNull(), "amount_not_a_number")
             .when(F.col("_amount") <= 0, "amount_not_positive")
             .when(F.col("_amount") > MAX_PAYMENT, "amount_over_limit"))
    return (decoded.withColumn("error", error)
            .withColumn("amount", F.round("_amount", 2).cast("decimal(15,2)")).drop("_v", "_amount"))


def decode_trades(raw: DataFrame) -> DataFrame:
    """Typed trade candidates with ``error`` = first failed rule (null for a valid message)."""
    rows = raw.where(F.col("topic") == "trade-events").withColumn("_v", json_object("message_value"))
    v = F.col("_v")
    number = lambda path: F.trim(json_scalar_text(v, path)).try_cast("decimal(18,8)")
    decoded = rows.select(
        *ORIGIN, "message_value", "broker_ts", v.alias("_v"),
        _trimmed(v, "$.tradeId").alias("trade_id"), _trimmed(v, "$.symbol").alias("symbol"), _trimmed(v, "$.side").alias("side"),
        number("$.quantity").alias("quantity"), number("$.price").alias("price"),
        F.coalesce(F.try_to_timestamp(_trimmed(v, "$.timestamp")), "broker_ts").alias("trade_ts"),
        _trimmed(v, "$.buyOrderId").alias("buy_order_id"), _trimmed(v, "$.sellOrderId").alias("sell_order_id"),
        _trimmed(v, "$.userId").alias("user_id"))
    positive = lambda name: F.coalesce(F.col(name) > 0, F.lit(False))
    error = (F.when(F.col("_v").isNull(), "not_a_json_object")
             .when(blank("trade_id"), "missing_trade_id").when(blank("symbol"), "missing_symbol").when(blank("side"), "missing_side")
             .when(~positive("quantity"), "quantity_not_positive").when(~positive("price"), "price_not_positive"))
    return (decoded.withColumn("error", error)
            .withColumn("amount", (F.col("quantity") * F.col("price")).cast("decimal(37,16)")).drop("_v"))


def first_delivery(valid: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per key: the delivery with the smallest (partition, offset)."""
    row = F.struct(*[F.col(c) for c in valid.columns])
    return valid.groupBy(key).agg(F.min_by(row, F.struct("kafka_partition", "kafka_offset")).alias("r")).select("r.*")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Bad messages with their origin, raw text and first failed rule."""
    return decoded.where(F.col("error").isNotNull()).select(*ORIGIN, F.col("message_value").alias("raw"),
                                                            "error", "broker_ts")


def normalize_events(raw: DataFrame) -> DataFrame:
    """User, order and system-metric messages in one event shape; others are dropped."""
    rows = raw.where(F.col("topic").isin("user-events", "order-events", "system-metrics")) \
        .withColumn("_v", json_object("message_value")).where(F.col("_v").isNotNull())
    v = F.col("_v")
    topic = F.col("topic")
    user_id = F.when(topic != "system-metrics", json_scalar_text(v, "$.userId"))
    event_type = (F.when(topic == "user-events", json_scalar_text(v, "$.action"))
                  .when(topic == "order-events", F.concat(F.lit("order_"), json_scalar_text(v, "$.status")))
                  .otherwise(F.lit("system_metrics")))
    source = (F.when(topic == "user-events", F.lit("kafka-stream"))
              .when(topic == "order-events", F.lit("order-system"))
              .otherwise(json_scalar_text(v, "$.service")))
    return rows.select(*ORIGIN, user_id.alias("user_id"), event_type.alias("event_type"), source.alias("source"),
                       F.col("broker_ts").alias("event_ts"), F.to_json(v).alias("data"))


#: Feeds of the routed messages: (feed, topic, field, accepted values in lower case).
ROUTES = (("login", "user-events", "action", ("login",)), ("purchase", "user-events", "action", ("purchase",)),
          ("page_view", "user-events", "action", ("page_view", "view")), ("mobile", "user-events", "platform", ("mobile",)),
          ("order_confirmed", "order-events", "status", ("confirmed",)))


def route_messages(raw: DataFrame) -> DataFrame:
    """Each user or order message once for every feed that takes it, with ``route`` naming the feed.

    Only text fields match, without regard to case or spaces around them; other topics and messages that are no JSON
    object go nowhere.
    """
    rows = raw.where(F.col("topic").isin(*{topic for _, topic, _, _ in ROUTES})).withColumn("_v", json_object("message_value"))
    feeds = F.array_compact(F.array(*[
        F.when((F.col("topic") == topic) & F.lower(F.trim(json_text("_v", f"$.{field}"))).isin(*values), feed)
        for feed, topic, field, values in ROUTES]))
    return rows.where(F.col("_v").isNotNull()).withColumn("route", F.explode(feeds)).drop("_v")


# Metric alert rules: (field, alert type, threshold).
METRIC_RULES = (("cpu", "high_cpu", 80.0), ("memory", "high_memory", 85.0))


def metric_alerts(raw: DataFrame) -> DataFrame:
    """One alert per system-metric message and metric above its threshold (numbers only)."""
    rows = raw.where(F.col("topic") == "system-metrics").withColumn("_v", json_object("message_value")) \
        .where(F.col("_v").isNotNull())
    v = F.col("_v")
    checks = F.array(*[F.struct(F.lit(t).alias("type"), json_number(v, f"$.{field}").alias("value"),
                                F.lit(limit).alias("threshold")) for field, t, limit in METRIC_RULES])
    return (rows.select("kafka_partition", "kafka_offset", json_text(v, "$.service").alias("service"), "broker_ts",
                        F.inline(checks))
            .where(F.col("value") > F.col("threshold")))


def text_lines(df: DataFrame, key: str = "id", text: str = "message_value") -> DataFrame:
    """Split long text values into numbered lines and mark which lines parse as JSON objects.

    A bad line is only marked; it never stops the scan.
    """
    pieces = df.where(F.col(text).isNotNull()).select(
        key, F.posexplode(F.split(F.col(text), "\n", -1)).alias("pos", "piece"),
        F.size(F.split(F.col(text), "\n", -1)).alias("_n"), F.col(text).endswith("\n").alias("_tail"))
    lines = pieces.where(~(F.col("_tail") & (F.col("pos") == F.col("_n") - 1)))
    line = F.regexp_replace("piece", "\r$", "")
    return lines.select(key, (F.col("pos") + 1).cast("int").alias("line_no"), line.alias("line")) \
        .withColumn("parsed", json_object(F.trim("line")).isNotNull())
