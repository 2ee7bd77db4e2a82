"""Recommendations from a small made-up table of ratings."""

import random

from tessera.operators.ml import als_recommend


def test_recommends_products_whose_ids_need_64_bits(spark):
    rng = random.Random(4)
    customers, products = [10**12 + i for i in range(20)], [5 * 10**10 + i for i in range(8)]
    rows = [(c, p, float(rng.randrange(1, 4))) for c in customers for p in rng.sample(products, 5)]
    ratings = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, rating float")
    per_customer, per_product, chosen = als_recommend(ratings, k=3, ranks=(2,), regs=(0.1,), folds=2)
    got = per_customer.collect()
    assert sorted((r.customer_id, r["rank"]) for r in got) == [(c, n) for c in customers for n in (1, 2, 3)]
    assert {r.product_id for r in got} <= set(products) and len({(r.customer_id, r.product_id) for r in got}) == 60
    assert {r.product_id for r in per_product.collect()} == set(products)
    assert chosen["rank"] == 2
