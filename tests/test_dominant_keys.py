"""Results for a customer who has most of the rows equal plain loops."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tessera.operators.fraud import fraud_repetition
from tessera.operators.sales import purchase_windows

START = datetime(2025, 3, 1, 22)


def by_customer(rows):
    out = {}
    for row in rows:
        out.setdefault(row[1], []).append(row)
    return out.values()


def test_purchase_windows(spark):
    rng = random.Random(1)
    rows = [(f"t{i:04}", 1 if i % 5 else rng.randrange(2, 9), START + timedelta(hours=rng.randrange(500)),
             Decimal(rng.choice(["-5.00", "0.00", "0.01", "19.99", "20.00", "1500.00", str(rng.randrange(10**6)) + ".50"]))) for i in range(400)]
    lines = spark.createDataFrame(rows, "transaction_id string, customer_id bigint, transaction_ts timestamp, total_amount decimal(15,2)")
    want = {}
    for mine in by_customer(rows):
        total, before = Decimal(0), None
        for id_, _, _, amount in sorted(mine, key=lambda r: (r[2], r[0])):
            total += amount
            want[id_] = [total, before, sum(r[3] for r in mine)]
            before = amount
        for rank, row in enumerate(sorted(mine, key=lambda r: (-r[3], r[0])), 1):
            want[row[0]].append(rank)
    got = {r.transaction_id: [r.running_total, r.previous_amount, r.customer_total, r.amount_rank] for r in purchase_windows(lines).collect()}
    assert got == want


def test_runs_go_on_over_midnight(spark):
    rng = random.Random(2)
    rows, at = [], START
    for i in range(600):
        at += timedelta(minutes=rng.choice([0, 10, 25, 30, 59 if i % 30 else 60, 40 if i % 50 else 3000]))
        rows.append((f"t{i:04}", 2 if i % 100 == 1 else 1, at, Decimal(5), "food" if i % 40 else rng.choice([None, ""])))
    rows.append(("none", 1, at, None, "food"))
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id bigint, event_ts timestamp, amount decimal(15,2), category string")
    want, last, position = {}, {}, {}
    for id_, customer, at, amount, category in sorted(rows[:-1], key=lambda r: (r[2], r[0])):
        group = customer, category
        position[group] = position[group] + 1 if group in last and at - last[group] < timedelta(hours=1) else 1
        last[group], want[id_] = at, (position[group], position[group] >= 6)
    assert {r.transaction_id: (r.run_position, r.flagged) for r in fraud_repetition(tx).collect()} == want
    assert max(p for p, _ in want.values()) > 30
