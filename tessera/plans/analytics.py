"""Graph and machine-learning jobs over the follow graph, purchases and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import conform
from tessera.operators import graph, ml
from tessera.sources.inputs import customer_payments, purchase_lines, sales_lines
from tessera.sources.tables import read_table, register_views


def _graph(spark: SparkSession, base: str):
    edges = read_table(spark, base, "follows")
    return graph.graph_vertices(read_table(spark, base, "accounts"), edges), edges


def graph_summary(spark: SparkSession, base: str) -> DataFrame:
    v, e = _graph(spark, base)
    return conform(graph.graph_summary(v, e), "vertex_count bigint, edge_count bigint, unknown_vertices bigint, "
                                              "self_loops bigint, distinct_edges bigint")


_V = """
WITH v AS (SELECT id, bool_or(known) AS known FROM (
  SELECT account_id AS id, true AS known FROM accounts UNION ALL SELECT src, false FROM follows
  UNION ALL SELECT dst, false FROM follows) GROUP BY id)
"""

GRAPH_SUMMARY_SQL = _V + """
SELECT (SELECT count(*) FROM v) AS vertex_count, (SELECT count(*) FROM follows) AS edge_count,
       (SELECT count(*) FROM v WHERE NOT known) AS unknown_vertices,
       (SELECT count(*) FROM follows WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows)) AS distinct_edges
"""


def degree_stats(spark: SparkSession, base: str) -> DataFrame:
    return conform(graph.degree_stats(read_table(spark, base, "follows")),
                   "vertex bigint, in_degree bigint, out_degree bigint, degree bigint, max_in bigint, max_out bigint, "
                   "max_degree bigint, avg_in double, avg_out double, avg_degree double")


DEGREE_STATS_SQL = """
WITH d AS (SELECT vertex, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS degree FROM (
             SELECT src AS vertex, 0 AS i, 1 AS o FROM follows UNION ALL SELECT dst, 1, 0 FROM follows) GROUP BY 1)
SELECT d.*, max(in_degree) OVER () AS max_in, max(out_degree) OVER () AS max_out, max(degree) OVER () AS max_degree,
       avg(in_degree) FILTER (WHERE in_degree > 0) OVER () AS avg_in, avg(out_degree) FILTER (WHERE out_degree > 0) OVER () AS avg_out,
       avg(degree) OVER () AS avg_degree FROM d
"""


def pagerank(spark: SparkSession, base: str, rounds: int = 10) -> DataFrame:
    v, e = _graph(spark, base)
    return conform(graph.pagerank(v, e, rounds), "vertex bigint, rank double")


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    v, e = _graph(spark, base)
    return conform(graph.connected_components(v, e), "vertex bigint, component bigint, component_size bigint")


def triangle_count(spark: SparkSession, base: str) -> DataFrame:
    v, e = _graph(spark, base)
    return conform(graph.triangle_count(v, e), "vertex bigint, triangles bigint, total_triangles bigint")


TRIANGLE_COUNT_SQL = _V + """
, p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
  adj AS (SELECT a AS x, b AS y FROM p UNION ALL SELECT b, a FROM p),
  t AS (SELECT a1.x AS vertex, count(*) AS c FROM adj a1 JOIN adj a2 ON a1.x = a2.x AND a1.y < a2.y
        JOIN p ON p.a = a1.y AND p.b = a2.y GROUP BY 1)
SELECT v.id AS vertex, coalesce(t.c, 0) AS triangles, (SELECT sum(c) FROM t) // 3 AS total_triangles
FROM v LEFT JOIN t ON t.vertex = v.id
"""


def follow_leaders(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return conform(graph.follow_leaders(read_table(spark, base, "follows"), k),
                   "kind string, rank int, vertex bigint, degree bigint")


FOLLOW_LEADERS_SQL = """
WITH i AS (SELECT dst AS vertex, count(*) AS degree FROM follows GROUP BY 1),
  o AS (SELECT src AS vertex, count(*) AS degree FROM follows GROUP BY 1)
SELECT * FROM (SELECT 'in' AS kind, row_number() OVER (ORDER BY degree DESC, vertex) AS rank, vertex, degree FROM i) WHERE rank <= 3
UNION ALL
SELECT * FROM (SELECT 'out', row_number() OVER (ORDER BY degree DESC, vertex) AS rank, vertex, degree FROM o) WHERE rank <= 3
"""


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return ml.feature_vectors(sales_lines(read_table(spark, base, "purchases")))


def fraud_classifiers(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    tx = customer_payments(read_table(spark, base, "payments")).where(F.col("is_fraud").isNotNull())
    metrics, _ = ml.fraud_classifiers(ml.fraud_features(tx), model_path)
    return metrics


def high_value_classifier(spark: SparkSession, base: str) -> DataFrame:
    return conform(ml.high_value_classifier(purchase_lines(read_table(spark, base, "purchases"))),
                   "label int, prediction int, count bigint, auc double")


def kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    return conform(ml.kmeans_segments(sales_lines(read_table(spark, base, "purchases"))),
                   "customer_id bigint, cluster int, silhouette double")


def als_recommend(spark: SparkSession, base: str) -> DataFrame:
    ratings = ml.purchase_ratings(purchase_lines(read_table(spark, base, "purchases")))
    per_user, _, _ = ml.als_recommend(ratings)
    return conform(per_user, "customer_id bigint, rank int, product_id bigint, score float")


def sales_regression(spark: SparkSession, base: str) -> DataFrame:
    return ml.sales_regression(sales_lines(read_table(spark, base, "purchases")))


# The default statement of ``sql_query``: top categories by revenue over completed shop lines.
DEFAULT_QUERY = """
SELECT lower(trim(category)) AS category, count(*) AS lines, sum(total_amount) AS revenue
FROM purchases WHERE upper(trim(status)) = 'DELIVERED' GROUP BY 1 ORDER BY revenue DESC
"""


def sql_query(spark: SparkSession, base: str, text: str = DEFAULT_QUERY, limit: int = 100) -> DataFrame:
    """Register the platform tables as views, run the SQL text, return at most ``limit`` rows."""
    if not text or not text.strip():
        raise ValueError("empty SQL text")
    register_views(spark, base)
    return spark.sql(text).limit(limit)
