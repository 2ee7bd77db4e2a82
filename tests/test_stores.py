"""Stores count each record once: late, repeated, or after a stop in the middle."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import events, market, messages as message_jobs, payments as payment_jobs, sales
from tessera.sources.tables import read_table
from tessera.streaming import jobs, stores, windows


def folder(name):
    return tempfile.mkdtemp(prefix=name)


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def arrive(rows, path, name):
    """Add made-up deliveries to a folder that a stream reads."""
    rows.coalesce(1).write.parquet(f"{path}/{name}")


def test_payments_three_days_late_give_alerts_and_joins_as_on_a_table(spark, sf001):
    work = folder("late-")
    payments, accounts = read_table(spark, sf001, "payments"), read_table(spark, sf001, "accounts")
    outputs = {f"{work}/alerts": windows.high_value_alerts, f"{work}/joined": lambda tx: windows.stream_table_join(tx, accounts)}
    late = F.xxhash64("transaction_id") % 10 == 0
    split = F.lit("2025-03-20").cast("timestamp")
    parts = [payments.where(~late & (F.col("event_ts") < split)), payments.where(~late & (F.col("event_ts") >= split)),
             payments.where(late).unionByName(payments.limit(500))]
    for number, part in enumerate(parts):
        arrive(part, f"{work}/source", number)
        stream = spark.readStream.schema(payments.schema).option("recursiveFileLookup", True).parquet(f"{work}/source")
        stores.run_once(stream, outputs, ["transaction_id"], "event_ts", f"{work}/seen", f"{work}/checkpoint")
    for path, transform in outputs.items():
        want = transform(payments)
        got = stores.read_batches(spark, path, want.schema)
        assert got.count() == want.count() > 0 and same(got, want)


def test_a_repeated_batch_changes_nothing(spark):
    work = folder("repeat-")
    schema = "id string, at timestamp, feed string"
    first = spark.createDataFrame([("a", None, "x"), ("b", None, "y"), ("a", None, "x")], schema)
    second = spark.createDataFrame([("b", None, "y"), ("c", None, "x"), (None, None, None)], schema)
    for number, batch in ((0, first), (1, second), (1, second), (0, first)):
        fresh = stores.unseen(batch, number, ["id"], "at", f"{work}/seen")
        stores.write_batch(fresh.select("id", "feed"), number, f"{work}/feeds", ["feed"])
        stores.remember(fresh, number, f"{work}/seen")
    got = stores.read_batches(spark, f"{work}/feeds", fresh.select("id", "feed").schema)
    assert sorted(map(str, map(tuple, got.collect()))) == ["('a', 'x')", "('b', 'y')", "('c', 'x')", "(None, None)"]


def test_a_payment_batch_adds_its_spend_once(spark, sf001):
    path = folder("accounts-") + "/store"
    once = payment_jobs.account_spend_update(spark, sf001, path)
    again = payment_jobs.account_spend_update(spark, sf001, path)
    assert same(once, again)
    more = payment_jobs.account_spend_update(spark, sf001, path, batch="another")
    spent = lambda rows: rows.agg(F.sum("total_spending")).first()[0]
    before = read_table(spark, sf001, "accounts").agg(F.sum("total_spending")).first()[0]
    assert spent(more) - spent(once) == spent(once) - before > 0
    profiles = payment_jobs.customer_profile_refresh(spark, sf001, path)
    assert profiles.count() == once.count()
    assert same(stores.SnapshotStore(spark, path).read().select("account_id", "total_spending", "status"),
                more.select("account_id", "total_spending", "status"))


def test_a_stop_between_snapshot_and_log_leaves_the_earlier_state(spark):
    path = folder("stop-") + "/store"
    store = stores.SnapshotStore(spark, path, spark.range(3))
    double = lambda rows: rows.select((F.col("id") * 2).alias("id"))

    class Stopping:
        read = property(lambda _: spark.read)

        def createDataFrame(self, *_):
            raise RuntimeError("stopped")

    store.spark = Stopping()
    with pytest.raises(RuntimeError):
        store.apply(double, "b1")
    assert len(os.listdir(path)) == 3
    store = stores.SnapshotStore(spark, path, spark.range(9))
    assert sorted(r.id for r in store.read().collect()) == [0, 1, 2]
    assert store.apply(double, "b1") and not store.apply(double, "b1")
    assert sorted(r.id for r in store.read().collect()) == [0, 2, 4]


def test_late_events_change_their_session(spark, sf001):
    work = folder("sessions-")
    whole = read_table(spark, sf001, "user_events")
    early = F.xxhash64("event_id") % 3 != 0
    whole.where(early).write.parquet(f"{work}/user_events.parquet")
    base = {"spark": spark, "base": work, "folder": f"{work}/store"}
    events.user_sessions(**base)
    whole.where(~early).unionByName(whole.limit(300)).write.mode("append").parquet(f"{work}/user_events.parquet")
    assert same(events.user_sessions(**base), events.user_sessions(spark, sf001))


def test_feeds_and_changes_hold_each_record_once_across_runs(spark, sf001):
    work = folder("feeds-")
    for job in (message_jobs.route_messages, market.change_events, message_jobs.trade_ingest):
        first = job(spark, sf001, f"{work}/{job.__name__}")
        rows = first.collect()
        again = job(spark, sf001, f"{work}/{job.__name__}").collect()
        assert sorted(map(str, rows)) == sorted(map(str, again)) and rows
    feed = spark.read.parquet(f"{work}/change_events/db-changes")
    assert feed.count() == market.change_events(spark, sf001).count()
    assert {"operation", "table_name", "data", "changed_at"} <= set(feed.selectExpr("json_object_keys(value) k").first().k)


def test_trade_messages(spark):
    """Made-up messages: quoted numbers, missing fields, bad values, and a redelivery with a smaller offset."""
    good = '{"tradeId": " t1 ", "symbol": "A-USD", "side": "buy", "quantity": "2.5", "price": 4, "timestamp": "2025-03-01T02:50:57", "userId": 7}'
    texts = [good.replace("2.5", "9"), good, "{broken", "[1]", "{}", good.replace("t1", "t2").replace("2025", "n/a"),
             good.replace('"price": 4', '"price": 0'), good.replace("A-USD", " ")]
    rows = [("trade-events", 0, 100 - i, None, text, None) for i, text in enumerate(texts[:2])]
    rows += [("trade-events", 0, 200 + i, None, text, None) for i, text in enumerate(texts[2:])]
    decoded = jobs.TRADES.decode(spark.createDataFrame(rows, jobs.topic_schema()))
    assert [r.error for r in decoded.orderBy("kafka_offset").collect()] == [
        None, None, "not_a_json_object", "not_a_json_object", "missing_trade_id", None, "price_not_positive", "missing_symbol"]
    from tessera.sources.messages import first_delivery
    got = {r.trade_id: r for r in first_delivery(decoded.where("error is null"), "trade_id").collect()}
    assert sorted(got) == ["t1", "t2"] and got["t2"].trade_ts is None
    assert (float(got["t1"].quantity), float(got["t1"].amount), got["t1"].user_id, got["t1"].side) == (2.5, 10.0, "7", "buy")


def test_stored_tables_join_without_a_shuffle(spark, sf001):
    joined = sales.customer_sales_store(spark, sf001)
    joined.collect()
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == read_table(spark, sf001, "purchases").count()
