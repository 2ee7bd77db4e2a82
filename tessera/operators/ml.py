"""Machine-learning jobs on MLlib: feature pipelines, fraud and sale classifiers, segments,
recommendations and revenue regression.

Features are built with DataFrame expressions (history features use the
bucketed range sums of ``tessera.operators.sequence``), models are MLlib
estimators, and every random step is seeded so runs repeat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (BinaryClassificationEvaluator, ClusteringEvaluator,
                                   MulticlassClassificationEvaluator, RegressionEvaluator)
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import norm_lower
from tessera.llm.numbering import number_rows
from tessera.operators.sequence import next_in_order, range_sums
from tessera.session import ensure_checkpoint_dir

SEED = 42
AGE_SPLITS = [0.0, 25.0, 35.0, 50.0, 65.0, float("inf")]


def _fill_text(c: str):
    return F.coalesce(norm_lower(c), F.lit("__null__"))


def feature_vectors(lines: DataFrame) -> DataFrame:
    """Indexed and one-hot categoricals, age buckets and scaled numerics in one vector per line."""
    cats = ["category", "customer_gender", "payment_method"]
    df = lines.select("transaction_id", *[_fill_text(c).alias(c) for c in cats],
                      F.col("customer_age").cast("double").alias("age"),
                      F.col("quantity").cast("double").alias("quantity"),
                      F.col("unit_price").cast("double").alias("unit_price"), "discount",
                      F.col("total_amount").cast("double").alias("amount"),
                      F.log1p(F.col("total_amount").cast("double")).alias("log_amount"),
                      F.log1p(F.col("unit_price").cast("double")).alias("log_price"),
                      F.pow(F.col("quantity").cast("double"), 2).alias("quantity_sq"),
                      F.hour("transaction_ts").cast("double").alias("hour"),
                      F.dayofweek("transaction_ts").cast("double").alias("day_of_week"),
                      F.month("transaction_ts").cast("double").alias("month"))
    df = df.na.fill(0.0)
    numerics = ["age", "quantity", "unit_price", "discount", "amount", "log_amount", "log_price", "quantity_sq",
                "hour", "day_of_week"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats]))
    stages.append(Bucketizer(splits=AGE_SPLITS, inputCol="age", outputCol="age_bucket", handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numerics, outputCol="numeric_raw"))
    stages.append(StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=False, withStd=True))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["age_bucket", "numeric"],
                                  outputCol="features"))
    model = Pipeline(stages=stages).fit(df)
    out = model.transform(df)
    return out.select("transaction_id", *[F.col(f"{c}_idx").cast("int").alias(f"{c}_index") for c in cats],
                      F.col("age_bucket").cast("int").alias("age_bucket"),
                      vector_to_array("features").alias("features"))


def fraud_features(tx: DataFrame) -> DataFrame:
    """Per labelled payment: amount and features from the customer's strictly earlier payments."""
    rows = tx.withColumn("country", F.col("location.country"))
    pairs = next_in_order(rows, ["customer_id"], "event_ts", "transaction_id", ["country", "payment_method"])
    prev = pairs.where(F.col("next_transaction_id").isNotNull()).select(
        F.col("next_transaction_id").alias("transaction_id"), F.col("event_ts").alias("prev_ts"),
        (~F.col("country").eqNullSafe(F.col("next_country"))).cast("int").alias("country_change"),
        (~F.col("payment_method").eqNullSafe(F.col("next_payment_method"))).cast("int").alias("method_change"))
    rows = rows.join(prev, "transaction_id", "left").na.fill(0, ["country_change", "method_change"])
    hour = range_sums(rows, ["customer_id"], "event_ts", "transaction_id",
                      {"txn_count_1h": F.lit(1), "location_changes": F.col("country_change"),
                       "payment_method_changes": F.col("method_change")}, lower=(-3600, "incl"))
    hours_since = (F.unix_micros("event_ts") - F.unix_micros("prev_ts")) / F.lit(3_600_000_000.0)
    return hour.select("transaction_id", F.col("is_fraud").cast("double").alias("label"),
                       F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"),
                       F.col("txn_count_1h").cast("double"), F.col("location_changes").cast("double"),
                       F.col("payment_method_changes").cast("double"),
                       F.coalesce(hours_since, F.lit(-1.0)).alias("time_since_last_txn"))


FRAUD_FEATURES = ["amount", "txn_count_1h", "location_changes", "payment_method_changes", "time_since_last_txn"]


def fraud_classifiers(features: DataFrame, model_path: str | None = None):
    """Fit forest, logistic and boosted-tree models; return (metrics DataFrame, forest importances).

    History features are computed once for both parts, vectors once for all models, and each model scores the test part once.
    """
    features = features.persist()
    train, test = features.randomSplit([0.8, 0.2], seed=SEED)
    prep = Pipeline(stages=[VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)]).fit(train)
    train, test = (prep.transform(part).select("features", "label").persist() for part in (train, test))
    models = {
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=10, subsamplingRate=0.8, seed=SEED),
        "logistic": LogisticRegression(regParam=0.01),
        "gbt": GBTClassifier(maxIter=20, seed=SEED),
    }
    auc_eval = BinaryClassificationEvaluator(metricName="areaUnderROC")
    acc_eval = MulticlassClassificationEvaluator(metricName="accuracy")
    rows, fitted = [], {}
    for name, est in models.items():
        fitted[name] = est.fit(train)
        scored = fitted[name].transform(test).select("label", "rawPrediction", "prediction").persist()
        rows.append((name, float(auc_eval.evaluate(scored)), float(acc_eval.evaluate(scored))))
        scored.unpersist()
    for held in (train, test, features):
        held.unpersist()
    order = {"random_forest": 0, "logistic": 1, "gbt": 2}
    best = sorted(rows, key=lambda r: (-r[1], order[r[0]]))[0][0]
    if model_path:
        PipelineModel([*prep.stages, fitted[best]]).write().overwrite().save(model_path)
    importances = dict(zip(FRAUD_FEATURES, fitted["random_forest"].featureImportances.toArray().tolist()))
    spark = features.sparkSession
    metrics = spark.createDataFrame([(n, a, c, n == best) for n, a, c in rows],
                                    "model string, auc double, accuracy double, is_best boolean")
    return metrics, importances


def high_value_classifier(lines: DataFrame, threshold: float = 2000.0) -> DataFrame:
    cats = ["category", "customer_gender", "customer_location", "payment_method"]
    df = (lines.where(F.col("total_amount").isNotNull() & F.col("quantity").isNotNull()
                      & F.col("unit_price").isNotNull() & F.col("customer_age").isNotNull())
          .select(*[_fill_text(c).alias(c) for c in cats],
                  F.col("quantity").cast("double").alias("quantity"),
                  F.col("unit_price").cast("double").alias("unit_price"), "discount",
                  F.col("customer_age").cast("double").alias("customer_age"),
                  (F.col("total_amount") >= threshold).cast("double").alias("label")))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    stages += [OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats]),
               VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["quantity", "unit_price", "discount",
                                                                      "customer_age"], outputCol="features"),
               LogisticRegression(maxIter=100)]
    train, test = df.randomSplit([0.8, 0.2], seed=SEED)
    scored = Pipeline(stages=stages).fit(train).transform(test).cache()
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return (scored.groupBy(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")).withColumn("auc", F.lit(float(auc))))


def customer_features(lines: DataFrame) -> DataFrame:
    latest = lines.agg(F.max("transaction_ts").alias("_latest"))
    gap = F.unix_micros("transaction_ts") - F.lag(F.unix_micros("transaction_ts")).over(
        Window.partitionBy("customer_id").orderBy("transaction_ts", "transaction_id"))
    per_line = lines.withColumn("_gap_days", gap / F.lit(86_400_000_000.0))
    agg = per_line.groupBy("customer_id").agg(
        F.sum("total_amount").cast("double").alias("total_spent"), F.count(F.lit(1)).cast("double").alias("txn_count"),
        F.avg("total_amount").cast("double").alias("avg_amount"), F.max("transaction_ts").alias("_last"),
        F.countDistinct(norm_lower("category")).cast("double").alias("unique_categories"),
        F.coalesce(F.avg("_gap_days"), F.lit(0.0)).alias("avg_days_between"))
    return (agg.crossJoin(latest)
            .withColumn("days_since_last", (F.unix_micros("_latest") - F.unix_micros("_last")) / F.lit(86_400_000_000.0))
            .drop("_latest", "_last"))


CUSTOMER_FEATURES = ["total_spent", "txn_count", "avg_amount", "days_since_last", "unique_categories", "avg_days_between"]


def kmeans_segments(lines: DataFrame, k: int = 5) -> DataFrame:
    feats = customer_features(lines)
    stages = [VectorAssembler(inputCols=CUSTOMER_FEATURES, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
              KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")]
    scored = Pipeline(stages=stages).fit(feats).transform(feats).cache()
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(scored)
    return scored.select("customer_id", F.col("cluster").cast("int"), F.lit(float(silhouette)).alias("silhouette"))


def purchase_ratings(purchase_rows: DataFrame) -> DataFrame:
    return (purchase_rows.groupBy("customer_id", "product_id")
            .agg(F.count(F.lit(1)).cast("float").alias("rating")))


def _small_ids(ratings: DataFrame, column: str) -> DataFrame | None:
    """A number ``_id`` for each id of ``column``, or none if the ids are 32-bit numbers themselves."""
    low, high = ratings.agg(F.min(column), F.max(column)).first()
    if low is None or (low >= -2**31 and high < 2**31):
        return None
    return number_rows(ratings.select(column, F.lit(0).alias("_all")).distinct(), "_all", "_id").drop("_all")


def als_recommend(ratings: DataFrame, k: int = 10, ranks=(10, 20, 50), regs=(0.01, 0.1, 0.5), folds: int = 3):
    """Tune ALS by k-fold RMSE, then return (top-k per customer, top-k per product, chosen parameters).

    The model takes 32-bit ids only; larger ones are numbered for it. Checkpoints let each fit drop its shuffle files
    after two iterations; without them, those of all fits stay on disk.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    numbered = {c: ids for c in ("customer_id", "product_id") if (ids := _small_ids(ratings, c)) is not None}
    for c, ids in numbered.items():
        ratings = ratings.join(ids, c).drop(c).withColumnRenamed("_id", c)

    def named(rows: DataFrame) -> DataFrame:
        for c, ids in numbered.items():
            rows = rows.join(ids.select(F.col(c).alias("_name"), F.col("_id").alias(c)), c).drop(c).withColumnRenamed("_name", c)
        return rows

    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="rating", maxIter=10, seed=SEED,
              coldStartStrategy="drop", checkpointInterval=2)
    grid = ParamGridBuilder().addGrid(als.regParam, list(regs)).addGrid(als.rank, list(ranks)).build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, seed=SEED,
                        parallelism=4)
    fit = cv.fit(ratings.cache())
    best = fit.bestModel
    chosen = {"rank": best.rank, "regParam": best._java_obj.parent().getRegParam(),
              "rmse": float(min(fit.avgMetrics))}
    per_user = (best.recommendForAllUsers(k).select("customer_id", F.posexplode("recommendations").alias("pos", "r"))
                .select("customer_id", (F.col("pos") + 1).alias("rank"), F.col("r.product_id").alias("product_id"),
                        F.col("r.rating").alias("score")))
    per_item = (best.recommendForAllItems(k).select("product_id", F.posexplode("recommendations").alias("pos", "r"))
                .select("product_id", (F.col("pos") + 1).alias("rank"), F.col("r.customer_id").alias("customer_id"),
                        F.col("r.rating").alias("score")))
    return named(per_user), named(per_item), chosen


def daily_category_features(lines: DataFrame) -> DataFrame:
    day = lines.groupBy("category", F.to_date("transaction_ts").alias("day")).agg(
        F.sum("total_amount").cast("double").alias("label"), F.avg("discount").alias("mean_discount"),
        F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("category").orderBy("day")
    prev7 = F.avg("label").over(w.rowsBetween(-7, -1))
    prev_day = (day.select("category", F.date_add("day", 1).alias("day"), F.col("lines").alias("prev_lines")))
    return (day.withColumn("hist_avg", F.coalesce(prev7, F.lit(0.0)))
            .join(prev_day, ["category", "day"], "left")
            .withColumn("prev_day_lines", F.coalesce("prev_lines", F.lit(0)).cast("double"))
            .withColumn("day_of_week", F.dayofweek("day").cast("double"))
            .withColumn("month", F.month("day").cast("double")).drop("prev_lines"))


REGRESSION_FEATURES = ["hist_avg", "mean_discount", "day_of_week", "month", "prev_day_lines"]


def sales_regression(lines: DataFrame) -> DataFrame:
    data = daily_category_features(lines)
    stages = [VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
              LinearRegression(regParam=0.1, elasticNetParam=0.5)]
    train, test = data.randomSplit([0.8, 0.2], seed=SEED)
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    metrics = [(m, float(RegressionEvaluator(metricName=m).evaluate(scored))) for m in ("rmse", "mae", "r2")]
    coefs = model.stages[-1].coefficients.toArray().tolist()
    metrics += [(f"coef_{n}", float(c)) for n, c in zip(REGRESSION_FEATURES, coefs)]
    return data.sparkSession.createDataFrame(metrics, "metric string, value double")
