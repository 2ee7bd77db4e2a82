"""Range sums over short look-backs: equal to plain loops, after one shuffle."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from tessera.operators.sequence import range_sums

START = datetime(2025, 3, 1, 22)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_short_ranges_take_one_shuffle(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2]), START + timedelta(hours=rng.randrange(200)), rng.randrange(9)) for i in range(300)]
    df = spark.createDataFrame([*rows, (300, None, START, 5), (301, 1, None, 5)], "id int, user int, ts timestamp, x int")
    got = range_sums(df, ["user"], "ts", "id", {"day": F.col("x"), "hour": F.col("x")},
                     lower={"day": (-86_400, "incl"), "hour": (-3_600, "excl")}, upper=(0, "incl"), maxes={"last": F.unix_seconds("ts")})
    assert shuffles(got) == 1
    found = {r.id: (r.day, r.hour, r.last) for r in got.collect()}
    assert len(found) == 302 and found[300] == (None, None, None)
    for i, user, ts, _ in rows:
        near = lambda span: [r for r in rows if r[1] == user and timedelta(0) <= ts - r[2] <= span]
        assert found[i][:2] == (sum(r[3] for r in near(timedelta(days=1))), sum(r[3] for r in near(timedelta(minutes=59))))
        assert found[i][2] == ts.replace(tzinfo=UTC).timestamp()
