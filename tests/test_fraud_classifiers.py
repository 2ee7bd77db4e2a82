"""Fraud models on small made-up features."""

import random

from pyspark.ml import PipelineModel

from tessera.operators.ml import FRAUD_FEATURES, fraud_classifiers


def test_fraud_features_are_computed_once(spark, tmp_path):
    rng = random.Random(5)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(float(i % 4 == 0), *[rng.random() + (i % 4 == 0) for _ in FRAUD_FEATURES]) for i in range(400)]
    schema = ", ".join(f"{c} double" for c in ["label", *FRAUD_FEATURES])
    metrics, importances = fraud_classifiers(spark.createDataFrame(rows, schema).mapInPandas(count, schema), str(tmp_path / "model"))
    assert seen.value == len(rows)
    assert [r.model for r in metrics.collect() if r.is_best and r.auc > 0.9] and set(importances) == set(FRAUD_FEATURES)
    assert "prediction" in PipelineModel.load(str(tmp_path / "model")).transform(spark.createDataFrame(rows, schema)).columns
