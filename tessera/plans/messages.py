"""Message-bus jobs: payment ingest, event normalisation, metric alerts, dead letters as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import conform
from tessera.session import job_dir
from tessera.sources import messages
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import jobs, stores

PAYMENT_COLS = ("transaction_id string, customer_id string, amount decimal(15,2), currency string, category string, "
                "merchant_id string, event_ts timestamp, status string, payment_method string, broker_ts timestamp, "
                "kafka_partition int, kafka_offset bigint")


def payment_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed, valid, de-duplicated payments decoded from the transactions topic."""
    decoded = messages.decode_payments(read_table(spark, base, "topic_messages"))
    return conform(messages.first_delivery(decoded.where(F.col("error").isNull())), PAYMENT_COLS)


def event_normalize(spark: SparkSession, base: str) -> DataFrame:
    return conform(messages.normalize_events(read_table(spark, base, "topic_messages")),
                   "topic string, kafka_partition int, kafka_offset bigint, user_id string, event_type string, "
                   "source string, event_ts timestamp, data string")


def metric_alerts(spark: SparkSession, base: str) -> DataFrame:
    return conform(messages.metric_alerts(read_table(spark, base, "topic_messages")),
                   "kafka_partition int, kafka_offset bigint, service string, type string, value double, "
                   "threshold double, broker_ts timestamp")


METRIC_ALERTS_SQL = """
WITH m AS (SELECT kafka_partition, kafka_offset, broker_ts, message_value::JSON AS d FROM topic_messages
           WHERE topic = 'system-metrics' AND json_valid(message_value) AND json_type(message_value::JSON) = 'OBJECT'),
  v AS (SELECT *, CASE WHEN json_type(d, '$.service') = 'VARCHAR' THEN d->>'$.service' END AS service,
               CASE WHEN json_type(d, '$.cpu') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (d->>'$.cpu')::DOUBLE END AS cpu,
               CASE WHEN json_type(d, '$.memory') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (d->>'$.memory')::DOUBLE END AS mem
        FROM m)
SELECT kafka_partition, kafka_offset, service, 'high_cpu' AS type, cpu AS value, 80.0::DOUBLE AS threshold, broker_ts
FROM v WHERE cpu > 80
UNION ALL
SELECT kafka_partition, kafka_offset, service, 'high_memory', mem, 85.0::DOUBLE, broker_ts FROM v WHERE mem > 85
"""


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return conform(messages.text_lines(read_table(spark, base, "failed_messages")),
                   "id bigint, line_no int, line string, parsed boolean")


def unparsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of ``text_lines`` that do not parse, with their id and line number."""
    return text_lines(spark, base).where(~F.col("parsed")).select("id", "line_no", "line")


def trade_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the trade messages into a store of typed trades and a quarantine of bad messages; returns the stored trades.

    With ``folder`` the store stays, and a later call takes only the messages that have come since.
    """
    folder = folder or job_dir(spark, "trade_ingest", fresh=True)
    jobs.run_ingest(spark, jobs.TRADES, stream_table(spark, base, "topic_messages"), f"{folder}/trades", f"{folder}/quarantine", f"{folder}/checkpoint")
    return jobs.stored_records(spark, jobs.TRADES, f"{folder}/trades")


def route_messages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream user and order messages into one folder per feed in a single pass; returns which feeds took which message."""
    folder = folder or job_dir(spark, "feeds", fresh=True)
    records = stream_table(spark, base, "topic_messages")
    stores.run_once(records, {f"{folder}/feeds": messages.route_messages}, messages.ORIGIN, "broker_ts",
                    f"{folder}/seen", f"{folder}/checkpoint", folders=["route"])
    schema = messages.route_messages(records).schema
    return stores.read_batches(spark, f"{folder}/feeds", schema).select(*messages.ORIGIN, "route")


ROUTE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, message_value::JSON AS d FROM topic_messages
           WHERE topic IN ('user-events', 'order-events') AND json_valid(message_value) AND json_type(message_value::JSON) = 'OBJECT'),
  v AS (SELECT topic, kafka_partition, kafka_offset,
               CASE WHEN json_type(d, '$.action') = 'VARCHAR' THEN lower(trim(d->>'$.action')) END AS action,
               CASE WHEN json_type(d, '$.platform') = 'VARCHAR' THEN lower(trim(d->>'$.platform')) END AS platform,
               CASE WHEN json_type(d, '$.status') = 'VARCHAR' THEN lower(trim(d->>'$.status')) END AS status FROM m)
SELECT topic, kafka_partition, kafka_offset, 'login' AS route FROM v WHERE topic = 'user-events' AND action = 'login'
UNION ALL SELECT topic, kafka_partition, kafka_offset, 'purchase' FROM v WHERE topic = 'user-events' AND action = 'purchase'
UNION ALL SELECT topic, kafka_partition, kafka_offset, 'page_view' FROM v WHERE topic = 'user-events' AND action IN ('page_view', 'view')
UNION ALL SELECT topic, kafka_partition, kafka_offset, 'mobile' FROM v WHERE topic = 'user-events' AND platform = 'mobile'
UNION ALL SELECT topic, kafka_partition, kafka_offset, 'order_confirmed' FROM v WHERE topic = 'order-events' AND status = 'confirmed'
"""
