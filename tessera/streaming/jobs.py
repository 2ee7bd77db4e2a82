"""Structured Streaming runs: file or Kafka sources, checkpointed sinks, idempotent batches.

Each runner reads a stream with a fixed schema, applies the same transform the
batch job uses, and writes through a checkpoint, so a stopped run resumes where
it left off. A batch replayed after a failure replaces what it wrote, or repeats
rows that reading the store removes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources import messages
from tessera.streaming.stores import write_batch

TOPIC_DDL = ("topic string, kafka_partition int, kafka_offset bigint, message_key string, message_value string, "
             "broker_ts timestamp")

STORE_DDL = ("transaction_id string, customer_id string, amount decimal(15,2), currency string, category string, "
             "merchant_id string, event_ts timestamp, status string, payment_method string, broker_ts timestamp, "
             "kafka_partition int, kafka_offset bigint")


def topic_schema() -> StructType:
    return StructType.fromDDL(TOPIC_DDL)


def store_schema() -> StructType:
    return StructType.fromDDL(STORE_DDL)


def kafka_records(spark: SparkSession, servers: str, topics: str, starting: str = "latest") -> DataFrame:
    """A Kafka source shaped like the stored topic table (value as text)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting).load())
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("message_key"),
                      F.col("value").cast("string").alias("message_value"), F.col("timestamp").alias("broker_ts"))


def file_records(spark: SparkSession, folder: str, schema: StructType | None = None,
                 max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema or topic_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Ingest:
    """How messages become typed records: the decoder, the records' key, and their stored columns."""

    decode: Callable[[DataFrame], DataFrame]
    key: str
    schema: str


PAYMENTS = Ingest(messages.decode_payments, "transaction_id", STORE_DDL)
TRADES = Ingest(messages.decode_trades, "trade_id",
                "trade_id string, symbol string, side string, quantity decimal(18,8), price decimal(18,8), amount decimal(37,16), "
                "trade_ts timestamp, buy_order_id string, sell_order_id string, user_id string, broker_ts timestamp, "
                "kafka_partition int, kafka_offset bigint")


def ingest_batch(kind: Ingest, batch: DataFrame, batch_id: int, store: str, quarantine_dir: str) -> None:
    """Decode one micro-batch: quarantine bad messages, append the records; ``stored_records`` settles repeats."""
    decoded = kind.decode(batch).cache()
    write_batch(messages.quarantine(decoded), batch_id, quarantine_dir)
    valid = decoded.where(F.col("error").isNull()).select(*StructType.fromDDL(kind.schema).fieldNames())
    messages.first_delivery(valid, kind.key).write.mode("append").parquet(store)
    decoded.unpersist()


def stored_records(spark: SparkSession, kind: Ingest, store: str) -> DataFrame:
    """Each record of the store once, as delivered at its smallest (partition, offset).

    A batch only appends, so ingest never reads what is stored. Deliveries that came in other batches,
    and batches replayed after a failure, are settled here.
    """
    return messages.first_delivery(spark.read.schema(kind.schema).parquet(store), kind.key)


def run_ingest(spark: SparkSession, kind: Ingest, records: DataFrame, store: str, quarantine_dir: str, checkpoint: str,
               available_now: bool = True, processing_time: str | None = None):
    """Stream raw messages into a store of typed records; returns the finished (or running) query."""
    spark.createDataFrame([], kind.schema).write.mode("ignore").parquet(store)
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(kind, df, bid, store, quarantine_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time
                                                                                  or "5 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stored_payments(spark: SparkSession, store: str) -> DataFrame:
    return stored_records(spark, PAYMENTS, store)


def run_payment_ingest(spark: SparkSession, records: DataFrame, store: str, quarantine_dir: str,
                       checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    return run_ingest(spark, PAYMENTS, records, store, quarantine_dir, checkpoint, available_now, processing_time)


def run_windowed(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                 output_mode: str = "append", fmt: str = "parquet", available_now: bool = True,
                 query_name: str | None = None):
    """Run a stream transform into a checkpointed sink (files in append mode, or a named memory table)."""
    out = transform(stream)
    writer = out.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if fmt == "memory":
        writer = writer.format("memory").queryName(query_name or sink)
    else:
        writer = writer.format(fmt).option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_recomputed(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], store: str, sink: str,
                   checkpoint: str, ts: str = "event_ts"):
    """Windowed results in which every late row counts, however late: no watermark drops any.

    Each batch is added to ``store``, partitioned by UTC day. The windows of the days it touches are then
    computed again from the store and replace those partitions of ``sink``. Windows must not be longer than a
    day; a replayed batch repeats rows, which the transforms remove.
    """
    def recompute(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn("_day", F.to_date(ts)).persist()
        dated.write.mode("append").partitionBy("_day").parquet(store)
        days = [row._day for row in dated.select("_day").distinct().collect() if row._day]
        dated.unpersist()
        touched = sorted({day + timedelta(days=k) for day in days for k in (-1, 0)})
        needed = sorted({day + timedelta(days=k) for day in touched for k in (-1, 0, 1)})
        rows = spark.read.parquet(store).where(F.col("_day").isin(needed)).drop("_day")
        (transform(rows).withColumn("_day", F.to_date("window_start")).where(F.col("_day").isin(touched))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(sink))

    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(recompute)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def encode(rows: DataFrame, key: str) -> DataFrame:
    """Rows as messages: ``key`` as text, and a JSON ``value`` with all columns, nulls included."""
    return rows.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("value"))


def publish(df: DataFrame, servers: str, topic: str, key: str) -> None:
    """Write rows as JSON messages keyed by ``key`` to a Kafka topic (batch)."""
    encode(df, key).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
