"""Shop sales jobs: reports over the purchases table, the order star join and file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import conform, norm_lower
from tessera.operators import sales as ops
from tessera.session import job_dir
from tessera.sources import files
from tessera.sources.inputs import purchase_lines, sales_lines
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return sales_lines(read_table(spark, base, "purchases"))


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return purchase_lines(read_table(spark, base, "purchases"))


# Counted sales lines as SQL: distinct, with an amount, category and location normalised.
_LINES = """
WITH lines AS (
  SELECT * REPLACE (lower(trim(category)) AS category, lower(trim(customer_location)) AS customer_location)
  FROM (SELECT DISTINCT * FROM purchases) WHERE total_amount IS NOT NULL
)
"""

STATS_COLS = ("txn_count bigint, total_amount decimal(25,2), avg_amount decimal(17,2), "
              "min_amount decimal(15,2), max_amount decimal(15,2)")


def category_stats(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Revenue statistics per product category, largest total first (the flagship report).

    The period filter is applied to the raw lines so it reaches the Parquet scan.
    """
    raw = ops.in_period(read_table(spark, base, "purchases"), start, end)
    return conform(ops.category_stats(sales_lines(raw)), "category string, " + STATS_COLS)


CATEGORY_STATS_SQL = _LINES + """
SELECT category, count(*) AS txn_count, sum(total_amount) AS total_amount,
       round(avg(total_amount), 2) AS avg_amount, min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM lines GROUP BY category ORDER BY total_amount DESC, category ASC NULLS FIRST
"""


def global_stats(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.global_stats(_lines(spark, base)), STATS_COLS)


GLOBAL_STATS_SQL = _LINES + """
SELECT count(*) AS txn_count, sum(total_amount) AS total_amount, round(avg(total_amount), 2) AS avg_amount,
       min(total_amount) AS min_amount, max(total_amount) AS max_amount FROM lines
"""


def customer_tiers(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.customer_tiers(_lines(spark, base)),
                   "customer_id bigint, total_spent decimal(25,2), txn_count bigint, tier string")


CUSTOMER_TIERS_SQL = _LINES + """
SELECT customer_id, sum(total_amount) AS total_spent, count(*) AS txn_count,
       CASE WHEN sum(total_amount) > 1000 THEN 'Premium' WHEN sum(total_amount) > 500 THEN 'Gold'
            WHEN sum(total_amount) > 200 THEN 'Silver' ELSE 'Bronze' END AS tier
FROM lines GROUP BY customer_id
"""


def customer_value_segments(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.customer_value_segments(_lines(spark, base)),
                   "segment string, customer_count bigint, segment_revenue decimal(35,2), avg_customer_spent double")


CUSTOMER_VALUE_SEGMENTS_SQL = _LINES + """
, c AS (SELECT customer_id, sum(total_amount) AS t FROM lines GROUP BY customer_id)
SELECT CASE WHEN t >= 5000 THEN 'High Value' WHEN t >= 2000 THEN 'Medium Value' ELSE 'Low Value' END AS segment,
       count(*) AS customer_count, sum(t) AS segment_revenue, sum(t)::DOUBLE / count(*) AS avg_customer_spent
FROM c GROUP BY 1
"""


def pivot_revenue(spark: SparkSession, base: str) -> DataFrame:
    cols = ", ".join(f"{name} decimal(25,2)" for _, name in ops.PIVOT_CATEGORIES)
    return conform(ops.pivot_revenue(_lines(spark, base)), "customer_location string, " + cols)


PIVOT_REVENUE_SQL = _LINES + """
SELECT customer_location,
  sum(total_amount) FILTER (WHERE category = 'electronics') AS electronics,
  sum(total_amount) FILTER (WHERE category = 'clothing') AS clothing,
  sum(total_amount) FILTER (WHERE category = 'home & garden') AS home_garden,
  sum(total_amount) FILTER (WHERE category = 'books') AS books,
  sum(total_amount) FILTER (WHERE category = 'sports') AS sports,
  sum(total_amount) FILTER (WHERE category = 'beauty') AS beauty,
  sum(total_amount) FILTER (WHERE category = 'toys') AS toys,
  sum(total_amount) FILTER (WHERE category = 'grocery') AS grocery
FROM lines GROUP BY customer_location
"""


def region_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.region_category_revenue(_lines(spark, base)),
                   "level string, customer_location string, category string, txn_count bigint, "
                   "revenue decimal(25,2), avg_amount double, max_amount decimal(15,2), units bigint")


REGION_CATEGORY_REVENUE_SQL = _LINES + """
SELECT CASE grouping(customer_location, category) WHEN 0 THEN 'location_category' WHEN 1 THEN 'location'
            ELSE 'category' END AS level,
       customer_location, category, count(*) AS txn_count, sum(total_amount) AS revenue,
       avg(total_amount)::DOUBLE AS avg_amount, max(total_amount) AS max_amount, sum(quantity) AS units
FROM lines GROUP BY GROUPING SETS ((customer_location, category), (customer_location), (category))
"""


def seasonal_stats(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.seasonal_stats(_lines(spark, base)),
                   "season string, txn_count bigint, revenue decimal(25,2), avg_amount double, avg_discount double")


SEASONAL_STATS_SQL = _LINES + """
SELECT CASE WHEN month(transaction_ts) IN (12, 1, 2) THEN 'Winter' WHEN month(transaction_ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(transaction_ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       count(*) AS txn_count, sum(total_amount) AS revenue, avg(total_amount)::DOUBLE AS avg_amount,
       avg(discount) AS avg_discount
FROM lines GROUP BY 1
"""


def location_payment_stats(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.location_payment_stats(_rows(spark, base)),
                   "customer_location string, payment_method string, txn_count bigint, avg_age double, "
                   "unique_customers bigint")


LOCATION_PAYMENT_STATS_SQL = """
SELECT lower(trim(customer_location)) AS customer_location, payment_method, count(*) AS txn_count,
       avg(customer_age) AS avg_age, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1, 2
"""


def cross_location_category(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.cross_location_category(_lines(spark, base)),
                   "customer_location string, category string, location_spending decimal(38,2), "
                   "category_revenue decimal(38,2)")


CROSS_LOCATION_CATEGORY_SQL = _LINES + """
, cs AS (SELECT customer_id, customer_location, customer_age, sum(total_amount) AS total_spent
         FROM lines GROUP BY ALL),
  ps AS (SELECT product_id, product_name, category, sum(total_amount) AS total_revenue FROM lines GROUP BY ALL)
SELECT cs.customer_location, ps.category, sum(cs.total_spent) AS location_spending,
       sum(ps.total_revenue) AS category_revenue
FROM cs CROSS JOIN ps GROUP BY cs.customer_location, ps.category
"""


def premium_customers(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.premium_customers(_lines(spark, base)),
                   "customer_id bigint, txn_count bigint, max_amount decimal(15,2)")


PREMIUM_CUSTOMERS_SQL = _LINES + """
SELECT customer_id, count(*) AS txn_count, max(total_amount) AS max_amount FROM lines
GROUP BY customer_id HAVING max(total_amount) > 1000 AND count(*) > 5
"""


def join_big_spenders(spark: SparkSession, base: str, min_total=500) -> DataFrame:
    return conform(ops.join_big_spenders(_lines(spark, base), min_total),
                   "transaction_id string, customer_id bigint, category string, total_amount decimal(15,2), "
                   "transaction_ts timestamp")


JOIN_BIG_SPENDERS_SQL = _LINES + """
SELECT transaction_id, customer_id, category, total_amount, transaction_ts FROM lines
WHERE customer_id IN (SELECT customer_id FROM lines GROUP BY customer_id HAVING sum(total_amount) > 500)
"""


def join_category_buyers(spark: SparkSession, base: str, category: str = "electronics") -> DataFrame:
    return conform(ops.join_category_buyers(_rows(spark, base), category),
                   "transaction_id string, customer_id bigint, category string, total_amount decimal(15,2)")


JOIN_CATEGORY_BUYERS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, customer_id, category, total_amount FROM p
WHERE customer_id IN (SELECT customer_id FROM p WHERE lower(trim(category)) = 'electronics')
"""


def union_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.union_cohorts(_rows(spark, base)),
                   "transaction_id string, customer_id bigint, customer_age int, cohort string")


UNION_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, customer_id, customer_age, 'under_30' AS cohort FROM p WHERE customer_age < 30
UNION ALL
SELECT transaction_id, customer_id, customer_age, 'over_40' AS cohort FROM p WHERE customer_age > 40
"""


def purchase_windows(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.purchase_windows(_lines(spark, base)),
                   "transaction_id string, customer_id bigint, transaction_ts timestamp, total_amount decimal(15,2), "
                   "amount_rank int, running_total decimal(25,2), customer_total decimal(25,2), "
                   "previous_amount decimal(15,2)")


PURCHASE_WINDOWS_SQL = _LINES + """
SELECT transaction_id, customer_id, transaction_ts, total_amount,
  row_number() OVER (PARTITION BY customer_id ORDER BY total_amount DESC, transaction_id) AS amount_rank,
  sum(total_amount) OVER (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
  sum(total_amount) OVER (PARTITION BY customer_id) AS customer_total,
  lag(total_amount) OVER (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id) AS previous_amount
FROM lines
"""


def top_n_per_group(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return conform(ops.top_n_per_group(_lines(spark, base), "customer_location", n),
                   "customer_location string, rank int, transaction_id string, customer_id bigint, "
                   "total_amount decimal(15,2)")


TOP_N_PER_GROUP_SQL = _LINES + """
SELECT * FROM (
  SELECT customer_location,
         row_number() OVER (PARTITION BY customer_location ORDER BY total_amount DESC, transaction_id) AS rank,
         transaction_id, customer_id, total_amount FROM lines) WHERE rank <= 3
"""


def top_customers(spark: SparkSession, base: str, min_count: int = 6, k: int = 10) -> DataFrame:
    return conform(ops.top_customers(_lines(spark, base), min_count, k),
                   "rank int, customer_id bigint, txn_count bigint, total_spent decimal(25,2), avg_spent double")


TOP_CUSTOMERS_SQL = _LINES + """
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id) AS rank, * FROM (
  SELECT customer_id, count(*) AS txn_count, sum(total_amount) AS total_spent,
         sum(total_amount)::DOUBLE / count(*) AS avg_spent
  FROM lines GROUP BY customer_id HAVING count(*) >= 6) ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def sales_tax(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.sales_tax(_lines(spark, base)),
                   "transaction_id string, customer_location string, total_amount decimal(15,2), "
                   "tax_rate decimal(6,4), tax decimal(15,2), total_with_tax decimal(16,2)")


SALES_TAX_SQL = _LINES + """
SELECT transaction_id, customer_location, total_amount, r AS tax_rate, round(total_amount * r, 2) AS tax,
       total_amount + round(total_amount * r, 2) AS total_with_tax
FROM (SELECT *, CASE customer_location WHEN 'new york' THEN 0.08 WHEN 'california' THEN 0.0725
                  WHEN 'texas' THEN 0.0625 WHEN 'florida' THEN 0.06 ELSE 0.05 END::DECIMAL(6,4) AS r FROM lines)
"""


def payment_discount(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.payment_discount(_lines(spark, base)),
                   "transaction_id string, payment_method string, total_amount decimal(15,2), rate decimal(4,3), "
                   "discount decimal(15,2), net_amount decimal(16,2)")


PAYMENT_DISCOUNT_SQL = _LINES + """
SELECT transaction_id, payment_method, total_amount, r AS rate, round(total_amount * r, 2) AS discount,
       total_amount - round(total_amount * r, 2) AS net_amount
FROM (SELECT *, CASE lower(trim(payment_method)) WHEN 'credit card' THEN 0.02 WHEN 'paypal' THEN 0.01
                  ELSE 0 END::DECIMAL(4,3) AS r FROM lines)
"""


def discount_rate(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.discount_rate(_lines(spark, base)),
                   "transaction_id string, payment_method string, quantity int, rate decimal(4,3), "
                   "discount decimal(15,2)")


DISCOUNT_RATE_SQL = _LINES + """
SELECT transaction_id, payment_method, quantity, r AS rate, round(total_amount * r, 2) AS discount
FROM (SELECT *, least(CASE lower(trim(payment_method)) WHEN 'credit card' THEN 0.02 WHEN 'paypal' THEN 0.015
                        ELSE 0 END + CASE WHEN quantity > 2 THEN 0.01 ELSE 0 END, 0.05)::DECIMAL(4,3) AS r
      FROM lines)
"""


def location_report(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.location_report(_lines(spark, base)),
                   "customer_location string, avg_age int, age_group string, txn_count bigint, "
                   "total_text string, avg_text string")


LOCATION_REPORT_SQL = _LINES + """
SELECT customer_location, a AS avg_age,
       CASE WHEN a IS NULL THEN NULL WHEN a < 25 THEN 'Young' WHEN a < 40 THEN 'Adult'
            WHEN a < 60 THEN 'Middle-aged' ELSE 'Senior' END AS age_group,
       n AS txn_count, '$' || round(t, 2)::VARCHAR AS total_text, '$' || round(t / n, 2)::DECIMAL(38,2)::VARCHAR AS avg_text
FROM (SELECT customer_location, trunc(avg(customer_age))::INT AS a, count(*) AS n, sum(total_amount) AS t
      FROM lines GROUP BY customer_location)
"""


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.profile_columns(read_table(spark, base, "purchases")),
                   "column_name string, null_count bigint, non_null_count bigint, mean double, stddev double, "
                   "min_value double, max_value double")


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count({c}) AS non_null_count, "
    f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min_value, "
    f"max({c}::DOUBLE) AS max_value FROM purchases"
    for c in ("quantity", "unit_price", "discount", "total_amount", "customer_age"))


def skew_profile(spark: SparkSession, base: str, table: str = "trades", key: str = "symbol") -> DataFrame:
    return conform(ops.skew_profile(read_table(spark, base, table), key),
                   "key_count bigint, min_rows bigint, max_rows bigint, mean_rows double, max_key string, "
                   "skewed boolean")


SKEW_PROFILE_SQL = """
WITH c AS (SELECT symbol, count(*) AS n FROM trades GROUP BY symbol)
SELECT count(*) AS key_count, min(n) AS min_rows, max(n) AS max_rows, avg(n) AS mean_rows,
       arg_min(symbol, (-n, symbol)) AS max_key, max(n) / avg(n) > 2 AS skewed FROM c
"""


def extreme_rows(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.extreme_rows(_lines(spark, base)),
                   "kind string, transaction_id string, customer_id bigint, product_id bigint, "
                   "total_amount decimal(15,2), transaction_ts timestamp")


EXTREME_ROWS_SQL = _LINES + """
SELECT * FROM (SELECT 'max' AS kind, transaction_id, customer_id, product_id, total_amount, transaction_ts
               FROM lines ORDER BY total_amount DESC, transaction_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'min' AS kind, transaction_id, customer_id, product_id, total_amount, transaction_ts
               FROM lines ORDER BY total_amount ASC, transaction_id LIMIT 1)
"""


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.distinct_counts(read_table(spark, base, "purchases")),
                   "customers bigint, products bigint, categories bigint, locations bigint")


DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       count(DISTINCT lower(trim(category))) AS categories,
       count(DISTINCT lower(trim(customer_location))) AS locations FROM purchases
"""

DETAIL_COLS = ("transaction_id string, order_id bigint, customer_id bigint, user_name string, product_id bigint, "
               "product_name string, brand string, category string, quantity int, price decimal(15,2), "
               "line_revenue decimal(27,2), transaction_ts timestamp, status string")


def order_details(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.order_details(_rows(spark, base), read_table(spark, base, "accounts"),
                                     read_table(spark, base, "products")), DETAIL_COLS)


def shop_order_details(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the order detail table as Parquet and return it as read back."""
    path = out or job_dir(spark, "shop_order_details")
    order_details(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_DETAILS = """
WITH d AS (
  SELECT p.transaction_id, p.order_id, p.customer_id, a.first_name || ' ' || a.last_name AS user_name,
         p.product_id, pr.name AS product_name, pr.brand, pr.category, p.quantity, p.unit_price AS price,
         p.quantity * p.unit_price AS line_revenue, p.transaction_ts, p.status
  FROM (SELECT DISTINCT * FROM purchases) p JOIN accounts a ON a.account_id = p.customer_id
  JOIN products pr ON pr.product_id = p.product_id)
"""

SHOP_ORDER_DETAILS_SQL = _DETAILS + "SELECT * FROM d"


def order_revenue_by_user(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.order_revenue_by_user(order_details(spark, base)),
                   "customer_id bigint, user_name string, revenue decimal(37,2), order_count bigint")


ORDER_REVENUE_BY_USER_SQL = _DETAILS + """
SELECT customer_id, any_value(user_name) AS user_name, sum(line_revenue) AS revenue,
       count(DISTINCT order_id) AS order_count FROM d GROUP BY customer_id
ORDER BY revenue DESC NULLS LAST, customer_id
"""


def popular_products(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.popular_products(order_details(spark, base)),
                   "product_id bigint, product_name string, units bigint, order_count bigint")


POPULAR_PRODUCTS_SQL = _DETAILS + """
SELECT product_id, any_value(product_name) AS product_name, sum(quantity) AS units,
       count(DISTINCT order_id) AS order_count FROM d GROUP BY product_id ORDER BY units DESC NULLS LAST, product_id
"""


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.monthly_revenue(order_details(spark, base)),
                   "month string, revenue decimal(37,2), order_count bigint")


MONTHLY_REVENUE_SQL = _DETAILS + """
SELECT strftime(transaction_ts, '%Y-%m') AS month, sum(line_revenue) AS revenue,
       count(DISTINCT order_id) AS order_count FROM d GROUP BY 1 ORDER BY 1
"""


def word_count(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.word_count(read_table(spark, base, "products")), "word string, occurrences bigint")


def sales_file_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export purchases as Parquet, CSV, JSON lines and a category/year partitioned copy."""
    folder = out or job_dir(spark, "sales_file_export")
    return files.export_sales(read_table(spark, base, "purchases"), folder)


def join_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Tag every sales line with its sales region and category group."""
    lines = (_rows(spark, base).withColumn("category", norm_lower("category"))
             .withColumn("customer_location", norm_lower("customer_location")))
    return conform(ops.join_lookup(lines),
                   "transaction_id string, customer_id bigint, customer_location string, region string, category string, "
                   "category_group string, total_amount decimal(15,2), transaction_ts timestamp")


JOIN_LOOKUP_SQL = """
SELECT transaction_id, customer_id, location AS customer_location,
       CASE location WHEN 'new york' THEN 'East' WHEN 'california' THEN 'West' WHEN 'texas' THEN 'South'
            WHEN 'florida' THEN 'South' ELSE 'Unknown' END AS region, kind AS category,
       CASE kind WHEN 'electronics' THEN 'Tech' WHEN 'clothing' THEN 'Fashion' WHEN 'home' THEN 'Lifestyle'
            WHEN 'home & garden' THEN 'Lifestyle' WHEN 'books' THEN 'Education' END AS category_group, total_amount, transaction_ts
FROM (SELECT *, lower(trim(category)) AS kind, lower(trim(customer_location)) AS location FROM (SELECT DISTINCT * FROM purchases))
"""


def daily_country_revenue(spark: SparkSession, base: str, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Shop revenue and orders per day and customer country."""
    lines = purchase_lines(read_table(spark, base, "purchases").where(F.col("transaction_ts") >= F.lit(since).cast("timestamp")))
    return conform(ops.daily_country_revenue(lines, read_table(spark, base, "accounts")),
                   "order_date date, country string, daily_revenue decimal(25,2), order_count bigint")


DAILY_COUNTRY_REVENUE_SQL = """
SELECT (transaction_ts AT TIME ZONE 'UTC')::DATE AS order_date, country, sum(total_amount) AS daily_revenue,
       count(DISTINCT order_id) AS order_count
FROM (SELECT DISTINCT * FROM purchases) JOIN accounts ON customer_id = account_id
WHERE transaction_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY 1, 2
"""


def join_customer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's total spend beside every location they bought from."""
    return conform(ops.join_customer_spend(purchase_lines(read_table(spark, base, "purchases"))),
                   "customer_id bigint, customer_location string, total_spent decimal(25,2)")


JOIN_CUSTOMER_SPEND_SQL = """
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)
SELECT DISTINCT customer_id, lower(trim(customer_location)) AS customer_location, total_spent
FROM p JOIN (SELECT customer_id, sum(total_amount) AS total_spent FROM p GROUP BY 1) USING (customer_id)
"""


def customer_sales_store(spark: SparkSession, base: str, folder: str | None = None, buckets: int = 4) -> DataFrame:
    """Store sales lines and accounts in buckets by customer, and join the two stored tables without moving rows.

    A larger platform takes more ``buckets``; both tables need the same number.
    """
    folder = folder or job_dir(spark, "customer_sales", fresh=True)
    sales = files.write_bucketed(read_table(spark, base, "purchases"), "customer_sales", f"{folder}/sales", "customer_id", buckets, "transaction_ts")
    accounts = files.write_bucketed(read_table(spark, base, "accounts"), "customer_accounts", f"{folder}/accounts", "account_id", buckets)
    joined = sales.join(accounts.select("account_id", "tier").hint("merge"), F.col("customer_id") == F.col("account_id"), "left")
    return joined.select("transaction_id", "customer_id", "transaction_ts", "total_amount", sales["status"], "tier")


CUSTOMER_SALES_STORE_SQL = """
SELECT transaction_id, customer_id, transaction_ts, total_amount, p.status, tier
FROM purchases p LEFT JOIN accounts a ON a.account_id = p.customer_id
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return conform(ops.cohort_retention(_rows(spark, base)),
                   "cohort_month date, months_since int, customers bigint, cohort_size bigint, retention double, "
                   "revenue decimal(25,2)")


COHORT_RETENTION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM purchases),
     first AS (SELECT customer_id, date_trunc('month', min(transaction_ts))::DATE AS cohort_month FROM lines GROUP BY 1),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, transaction_ts::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention, coalesce(sum(total_amount), 0) AS revenue
FROM lines JOIN first USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
