"""Hand-built inputs with known answers, boundary cases and brute-force cross-checks."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import fraud, graph, payments, sales
from tessera.operators.sequence import asof_join, range_sums
from tessera.sources.inputs import sales_lines

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _graph(spark, edges, ids):
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame([(i, True) for i in ids], "id bigint, known boolean")
    return v, e


def test_pagerank_four_vertices(spark):
    v, e = _graph(spark, [(1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (4, 1)], [1, 2, 3, 4])
    got = {r.vertex: round(r.rank, 4) for r in graph.pagerank(v, e).collect()}
    assert got == {1: 1.2982, 2: 0.7018, 3: 1.2982, 4: 0.7018}


def test_long_chain_is_one_component(spark):
    n = 150
    v = spark.range(n + 1).select("id", F.lit(True).alias("known"))
    e = spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = {(r.component, r.component_size) for r in graph.connected_components(v, e).collect()}
    assert got == {(0, n + 1)}


def test_connected_components_keep_isolated_vertices(spark):
    v, e = _graph(spark, [(1, 2), (2, 3), (4, 5)], [1, 2, 3, 4, 5, 6])
    got = {r.vertex: (r.component, r.component_size) for r in graph.connected_components(v, e).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_triangles_ignore_direction_loops_and_repeats(spark):
    edges = [(1, 2), (2, 3), (3, 1), (2, 4), (4, 5), (5, 2), (1, 4), (2, 1), (3, 3)]
    v, e = _graph(spark, edges, [1, 2, 3, 4, 5])
    rows = graph.triangle_count(v, e).collect()
    assert {r.vertex: r.triangles for r in rows} == {1: 2, 2: 3, 3: 1, 4: 2, 5: 1}
    assert {r.total_triangles for r in rows} == {3}


def test_triangles_match_brute_force_on_random_graph(spark):
    rng = random.Random(7)
    edges = [(rng.randint(1, 25), rng.randint(1, 25)) for _ in range(120)]
    v, e = _graph(spark, edges, range(1, 26))
    adj = {i: set() for i in range(1, 26)}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    expect = {u: sum(1 for x in adj[u] for y in adj[u] if x < y and y in adj[x]) for u in adj}
    assert {r.vertex: r.triangles for r in graph.triangle_count(v, e).collect()} == expect


def _bars(spark, closes, symbol="ABC"):
    rows = [(symbol, T0 + dt.timedelta(hours=i), Decimal(c), Decimal(c), Decimal(c), Decimal(c), Decimal(1))
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, bar_ts timestamp, open decimal(18,8), high decimal(18,8), "
                                       "low decimal(18,8), close decimal(18,8), volume decimal(28,8)")


def _trades(spark, rows):
    return spark.createDataFrame(
        [(i + 1, 1, "ABC", side, Decimal(q), Decimal(p), T0 + dt.timedelta(minutes=i)) for i, (side, q, p) in enumerate(rows)],
        "trade_id bigint, user_id bigint, symbol string, side string, quantity decimal(18,8), price decimal(18,8), "
        "trade_ts timestamp")


def _fold(rows):
    q, avg = Decimal(0), None
    for side, size, price in rows:
        size, price = Decimal(size), Decimal(price)
        nq = q + (size if side == "BUY" else -size)
        if q == 0 or (nq != 0 and (nq > 0) != (q > 0)):
            avg = price.quantize(Decimal("1e-8"), ROUND_HALF_UP)
        elif abs(nq) > abs(q):
            avg = ((abs(q) * avg + size * price) / abs(nq)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        q = nq
    return q, avg


def _payments(spark, rows):
    return spark.createDataFrame(
        [(f"t{i:03d}", cust, Decimal(a) if a is not None else None, cat, T0 + dt.timedelta(minutes=m), status)
         for i, (cust, a, cat, m, status) in enumerate(rows)],
        "transaction_id string, customer_id bigint, amount decimal(15,2), category string, event_ts timestamp, "
        "status_norm string")


def test_high_value_needs_no_prior_high_payment(spark):
    tx = _payments(spark, [(1, "15000", "shop", 0, "COMPLETED"), (1, "20000", "shop", 10, "COMPLETED"),
                           (2, "10000", "shop", 0, "COMPLETED"), (3, None, "shop", 0, "COMPLETED")])
    got = {r.transaction_id: r.flagged for r in fraud.fraud_high_value(tx).collect()}
    assert got == {"t000": True, "t001": False, "t002": False, "t003": False}


def test_card_testing_window_boundary(spark):
    tx = _payments(spark, [(1, "5", "shop", 0, "PENDING"), (1, "1500", "shop", 10, "PENDING"),
                           (2, "5", "shop", 0, "PENDING"), (2, "1500", "shop", 11, "PENDING")])
    got = {r.transaction_id: r.flagged for r in fraud.fraud_card_testing(tx).collect()}
    assert got == {"t000": False, "t001": True, "t002": False, "t003": False}


def test_range_sums_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 3), f"r{i:03d}", T0 + dt.timedelta(seconds=rng.randint(0, 4 * 86_400)), rng.randint(0, 9))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, id string, ts timestamp, v int")
    out = range_sums(df, ["k"], "ts", "id", {"s": F.col("v")}, lower=(-3600, "incl"), upper=(0, "incl"),
                     bucket_seconds=3 * 3600)
    got = {r.id: r.s for r in out.collect()}
    for k, i, t, _ in rows:
        expect = sum(v for k2, _, t2, v in rows if k2 == k and t - dt.timedelta(hours=1) <= t2 <= t)
        assert got[i] == expect


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(9)
    quotes = [("A" if i % 3 else "B", T0 + dt.timedelta(minutes=rng.randint(0, 5000)), i, i * 10) for i in range(40)]
    left = [(j, "A" if j % 2 else "B", T0 + dt.timedelta(minutes=rng.randint(0, 5000))) for j in range(80)]
    q = spark.createDataFrame(quotes, "symbol string, qts timestamp, seq bigint, val bigint")
    l_df = spark.createDataFrame(left, "id bigint, symbol string, ts timestamp")
    out = asof_join(l_df, q, ["symbol"], "ts", ["id"], "qts", ["seq"], F.col("val"), bucket_seconds=86_400)
    got = {r.id: r.asof for r in out.collect()}
    for j, s, t in left:
        best = max(((qt, sq, v) for sy, qt, sq, v in quotes if sy == s and qt <= t), default=None)
        assert got[j] == (best[2] if best else None)


def test_screening_boundaries(spark):
    rows = [("a", Decimal("10000"), "192.168.1.1"), ("b", Decimal("15000"), "8.8.8.8"), ("c", Decimal("60000"), "10.0.0.1"),
            ("d", None, None)]
    df = spark.createDataFrame(rows, "transaction_id string, amount decimal(15,2), ip string") \
        .withColumn("location", F.struct(F.col("ip").alias("ip_address")))
    got = {r.transaction_id: (r.score, r.recommendation, r.reasons) for r in payments.screen_transactions(df).collect()}
    assert got == {"a": (30, "APPROVE", []), "b": (50, "APPROVE", []), "c": (60, "REVIEW", ["Large transaction amount"]),
                   "d": (20, "APPROVE", [])}


def test_validation_reports_first_failure(spark):
    # Made-up payments for the test: one with nothing filled in, one over the cap.
    rows = [(None, None, None, None), ("x", 7, Decimal("2000000"), "shop"), ("y", 7, Decimal("5"), " ")]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id bigint, amount decimal(15,2), category string")
    got = {r.transaction_id: r.error for r in payments.validation_errors(df).collect()}
    assert got == {None: "missing_transaction_id", "x": "amount_over_limit", "y": "missing_category"}


def test_sales_reports_on_odd_rows(spark):
    rows = [("1", 1, 1200.00, " Electronics ", "NY"), ("1", 1, 1200.00, " Electronics ", "NY"),
            ("2", 1, 25.99, "electronics", "ny "), ("3", 2, 179.98, "Books", None), ("4", 3, None, "Toys", "TX")]
    df = spark.createDataFrame(
        [(t, c, Decimal(str(a)) if a is not None else None, cat, loc) for t, c, a, cat, loc in rows],
        "transaction_id string, customer_id bigint, total_amount decimal(15,2), category string, customer_location string")
    lines = sales_lines(df)
    stats = {r.category: (r.txn_count, r.total_amount) for r in sales.category_stats(lines).collect()}
    assert stats == {"electronics": (2, Decimal("1225.99")), "books": (1, Decimal("179.98"))}
    tiers = {r.customer_id: r.tier for r in sales.customer_tiers(lines).collect()}
    assert tiers == {1: "Premium", 2: "Bronze"}


def test_constant_amounts_are_no_outliers(spark):
    rows = [(f"{c}-{i}", c, T0 + dt.timedelta(hours=i), Decimal(c) / 7 if i < 14 else Decimal(c) * 9, "COMPLETED", "food")
            for c in range(1, 60) for i in range(15)]
    tx = spark.createDataFrame([(*r[:3], r[3].quantize(Decimal("0.01")), *r[4:]) for r in rows],
                               "transaction_id string, customer_id bigint, event_ts timestamp, amount decimal(15,2), status_norm string, category string")
    flagged = {r.transaction_id for r in fraud.fraud_three_sigma(tx).where("flagged").collect()}
    assert flagged == {f"{c}-14" for c in range(1, 60)}
    assert {r.transaction_id for r in fraud.history_flags(tx).where("three_sigma").collect()} == flagged


def test_notices_of_one_dominant_customer(spark):
    """New categories agree with a plain loop when nearly all payments are one customer's; ties and nulls included."""
    rng = random.Random(3)
    rows = [(f"t{i:04}", 1 if i % 20 else 2, Decimal(10), rng.choice(["food", "fuel", "toys", None]),
             T0 + dt.timedelta(minutes=rng.randrange(300)), rng.choice(["COMPLETED", "PENDING", None])) for i in range(400)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id bigint, amount decimal(15,2), category string, "
                                     "event_ts timestamp, status_norm string")
    used, expected = set(), set()
    for name, customer, _, category, _, status in sorted(rows, key=lambda r: (r[4], r[0])):
        if category and (customer, category) not in used:
            expected.add((name, customer, "NEW_CATEGORY"))
        if status == "COMPLETED":
            used.add((customer, category))
    got = [tuple(r) for r in fraud.transaction_notices(tx).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_pages_together_are_all_payments_newest_first(spark):
    """Pages that begin, end and lie within a day, and one beyond the last payment."""
    rng = random.Random(8)
    rows = [(1 + (i % 7 == 0), f"t{i:03d}", T0 + dt.timedelta(hours=rng.choice([0, 1, 1, 30, 31, 90, 200])), " paid ") for i in range(130)]
    tx = spark.createDataFrame(rows, "customer_id bigint, transaction_id string, event_ts timestamp, status string")
    want = [r[1] for r in sorted((r for r in rows if r[0] == 1), key=lambda r: (r[2], r[1]), reverse=True)]
    got = [(r.position, r.transaction_id) for page in range(5)
           for r in sorted(payments.paginate_payments(tx, 1, "PAID", page, 30).collect(), key=lambda r: r.position)]
    assert got == list(enumerate(want, 1))
