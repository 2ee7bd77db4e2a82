"""Streams equal their batch jobs, and a stopped stream resumes without loss or duplicates."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.sources import messages
from tessera.sources.tables import read_table
from tessera.streaming import jobs, windows


def _split_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in arrival order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_payment_ingest_resumes_without_duplicates(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-")
    raw = read_table(spark, sf001, "topic_messages")
    staged = _split_files(raw, os.path.join(work, "staged"), 3, "broker_ts")
    source = os.path.join(work, "source")
    os.makedirs(source)
    store, quarantine_dir, ck = (os.path.join(work, n) for n in ("store", "quarantine", "checkpoint"))

    def deliver(path, name):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{name}-{f}"))

    deliver(staged[0], "a")
    deliver(staged[1], "b")
    jobs.run_payment_ingest(spark, jobs.file_records(spark, source, max_files=1), store, quarantine_dir, ck)
    deliver(staged[2], "c")
    jobs.run_payment_ingest(spark, jobs.file_records(spark, source, max_files=1), store, quarantine_dir, ck)
    jobs.run_payment_ingest(spark, jobs.file_records(spark, source, max_files=1), store, quarantine_dir, ck)

    stored = jobs.stored_payments(spark, store)
    decoded = messages.decode_payments(raw)
    expected = messages.first_delivery(decoded.where(F.col("error").isNull())).select(stored.columns)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).isEmpty()
    bad = spark.read.parquet(quarantine_dir)
    assert bad.count() == decoded.where(F.col("error").isNotNull()).count()


def test_a_smaller_offset_that_arrives_later_wins(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="offsets-"), "store")
    row = lambda offset, status: ("t1", "1", None, "EUR", "shop", "m", None, status, "card", None, 0, offset)
    for offset, status in ((7, "COMPLETED"), (3, "PENDING"), (3, "PENDING")):
        spark.createDataFrame([row(offset, status)], jobs.store_schema()).write.mode("append").parquet(store)
    assert [(r.kafka_offset, r.status) for r in jobs.stored_payments(spark, store).collect()] == [(3, "PENDING")]


def test_candle_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="candles-")
    trades = read_table(spark, sf001, "trades")
    _split_files(trades, os.path.join(work, "source"), 3, "ingest_ts")
    stream = jobs.file_records(spark, os.path.join(work, "source", "*"), schema=trades.schema, max_files=1)
    jobs.run_windowed(stream, windows.trade_candles, "candles_stream", os.path.join(work, "ck"),
                      output_mode="complete", fmt="memory", query_name="candles_stream")
    streamed = spark.table("candles_stream")
    batch = windows.trade_candles(trades)
    cols = ["symbol", "window_start", "trade_count", "volume", "open", "close", "high", "low"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).isEmpty()
    assert batch.select(cols).exceptAll(streamed.select(cols)).isEmpty()


def test_payments_hours_late_count_like_on_a_table(spark, sf001):
    work = tempfile.mkdtemp(prefix="late-")
    payments = read_table(spark, sf001, "payments")
    late = F.xxhash64("transaction_id") % 50 == 0
    arrival = F.when(late, F.col("event_ts") + F.expr("interval 3 days")).otherwise(F.col("event_ts"))
    _split_files(payments.withColumn("arrival", arrival), os.path.join(work, "source"), 3, "arrival")
    stream = jobs.file_records(spark, os.path.join(work, "source", "*"), schema=payments.schema, max_files=1)
    paths = [os.path.join(work, name) for name in ("store", "sink", "checkpoint")]
    jobs.run_recomputed(stream, windows.hourly_spending, *paths)
    batch = windows.hourly_spending(payments)
    streamed = spark.read.parquet(paths[1]).select(batch.columns)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty()
