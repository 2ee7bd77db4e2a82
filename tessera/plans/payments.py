"""Payment jobs: fraud rules, limits, reports, windowed alerts and account maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import conform
from tessera.operators import fraud, payments as pay
from tessera.session import job_dir
from tessera.sources.inputs import customer_payments, distinct_payments
from tessera.sources.tables import read_table
from tessera.streaming import windows
from tessera.streaming.stores import SnapshotStore

AS_OF = "2025-03-31 00:00:00"


def _payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payments")


def _tx(spark: SparkSession, base: str) -> DataFrame:
    return customer_payments(_payments(spark, base))


def _distinct(spark: SparkSession, base: str) -> DataFrame:
    return distinct_payments(_payments(spark, base))


# Distinct payments of known customers, as SQL.
_TX = """
WITH tx AS (
  SELECT * REPLACE (lower(trim(category)) AS category), upper(trim(status)) AS status_norm
  FROM (SELECT DISTINCT * FROM payments) WHERE customer_id IS NOT NULL)
"""

# History of a payment p among rows q: earlier in (event_ts, transaction_id), completed, within a look-back.
_EARLIER = "(q.event_ts < p.event_ts OR (q.event_ts = p.event_ts AND q.transaction_id < p.transaction_id))"


def _history(days: int) -> str:
    return (f"q.customer_id = p.customer_id AND q.status_norm = 'COMPLETED' AND {_EARLIER} "
            f"AND q.event_ts >= p.event_ts - INTERVAL {days} DAY")


FLAG_COLS = "transaction_id string, customer_id bigint, event_ts timestamp, amount decimal(15,2)"


def fraud_high_value(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_high_value(_tx(spark, base)), FLAG_COLS + ", prior_high bigint, flagged boolean")


FRAUD_HIGH_VALUE_SQL = _TX + f"""
SELECT transaction_id, customer_id, event_ts, amount, prior_high,
       coalesce(amount > 10000, false) AND prior_high = 0 AS flagged
FROM (SELECT p.*, (SELECT count(*) FROM tx q WHERE {_history(90)} AND q.amount > 10000) AS prior_high FROM tx p)
"""


def fraud_card_testing(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_card_testing(_tx(spark, base)),
                   FLAG_COLS + ", last_small_ts timestamp, flagged boolean")


FRAUD_CARD_TESTING_SQL = _TX + f"""
SELECT transaction_id, customer_id, event_ts, amount, last_small_ts,
       coalesce(amount > 1000, false) AND last_small_ts IS NOT NULL AS flagged
FROM (SELECT p.*, (SELECT max(q.event_ts) FROM tx q WHERE q.customer_id = p.customer_id AND {_EARLIER}
                   AND q.amount <= 10 AND q.event_ts >= p.event_ts - INTERVAL 10 MINUTE) AS last_small_ts FROM tx p)
"""


def fraud_repetition(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_repetition(_tx(spark, base)),
                   FLAG_COLS + ", category string, run_position int, flagged boolean")


FRAUD_REPETITION_SQL = _TX + """
, g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w >= INTERVAL 1 HOUR
                       THEN 1 ELSE 0 END AS s
        FROM tx WHERE amount IS NOT NULL
        WINDOW w AS (PARTITION BY customer_id, amount, category ORDER BY event_ts, transaction_id)),
  r AS (SELECT *, sum(s) OVER (PARTITION BY customer_id, amount, category ORDER BY event_ts, transaction_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
SELECT transaction_id, customer_id, event_ts, amount, category, pos AS run_position, pos >= 6 AS flagged
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, amount, category, run
                                   ORDER BY event_ts, transaction_id) AS pos FROM r)
"""


def fraud_night(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_night(_tx(spark, base)), FLAG_COLS + ", prior_night bigint, flagged boolean")


FRAUD_NIGHT_SQL = _TX + f"""
SELECT transaction_id, customer_id, event_ts, amount, prior_night,
       hour(event_ts) < 6 AND coalesce(amount > 1000, false) AND prior_night <= 5 AS flagged
FROM (SELECT p.*, (SELECT count(*) FROM tx q WHERE {_history(30)} AND hour(q.event_ts) < 6) AS prior_night FROM tx p)
"""


def fraud_first_foreign(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_first_foreign(_tx(spark, base)),
                   FLAG_COLS + ", category string, prior_foreign bigint, flagged boolean")


FRAUD_FIRST_FOREIGN_SQL = _TX + f"""
SELECT transaction_id, customer_id, event_ts, amount, category, prior_foreign,
       coalesce(category LIKE '%international%' OR category LIKE '%foreign%', false) AND prior_foreign = 0 AS flagged
FROM (SELECT p.*, (SELECT count(*) FROM tx q WHERE {_history(90)}
                   AND (q.category LIKE '%international%' OR q.category LIKE '%foreign%')) AS prior_foreign FROM tx p)
"""


def fraud_three_sigma(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_three_sigma(_tx(spark, base)),
                   FLAG_COLS + ", history_count bigint, history_mean double, history_stddev double, flagged boolean")


FRAUD_THREE_SIGMA_SQL = _TX + f"""
, h AS (SELECT p.transaction_id, count(q.amount) AS n, avg(q.amount::DOUBLE) AS m, stddev_samp(q.amount::DOUBLE) AS sd
        FROM tx p LEFT JOIN tx q ON {_history(30)} AND q.amount IS NOT NULL GROUP BY p.transaction_id)
SELECT tx.transaction_id, customer_id, event_ts, amount, n AS history_count, m AS history_mean, sd AS history_stddev,
       coalesce(n > 10 AND amount > m + 3 * sd, false) AS flagged
FROM tx JOIN h USING (transaction_id)
"""


def fraud_merchant(spark: SparkSession, base: str) -> DataFrame:
    lines = _distinct(spark, base).withColumn("category", F.lower(F.trim("category")))
    return conform(fraud.fraud_merchant(lines),
                   "transaction_id string, customer_id bigint, amount decimal(15,2), category string")


FRAUD_MERCHANT_SQL = """
SELECT transaction_id, customer_id, amount, category FROM (
  SELECT * REPLACE (lower(trim(category)) AS category) FROM (SELECT DISTINCT * FROM payments))
WHERE amount > 5000 AND (category LIKE '%gambling%' OR category LIKE '%cryptocurrency%'
                         OR category LIKE '%cash advance%' OR category LIKE '%money transfer%')
"""


def fraud_velocity(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_velocity(_tx(spark, base)),
                   FLAG_COLS + ", minute_count bigint, hour_count bigint, hour_amount decimal(25,2), flag string")


FRAUD_VELOCITY_SQL = _TX + """
, a AS (SELECT *, count(*) OVER (PARTITION BY customer_id, date_trunc('minute', event_ts)
                                 ORDER BY event_ts, transaction_id ROWS UNBOUNDED PRECEDING) AS minute_count FROM tx),
  b AS (SELECT *, CASE WHEN minute_count <= 10 THEN
          sum(CASE WHEN minute_count <= 10 THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id, date_trunc('hour', event_ts)
              ORDER BY event_ts, transaction_id ROWS UNBOUNDED PRECEDING) END AS hour_count FROM a),
  c AS (SELECT *, CASE WHEN minute_count <= 10 AND hour_count <= 50 THEN
          sum(CASE WHEN minute_count <= 10 AND hour_count <= 50 THEN coalesce(amount, 0) ELSE 0 END)
              OVER (PARTITION BY customer_id, date_trunc('hour', event_ts)
                    ORDER BY event_ts, transaction_id ROWS UNBOUNDED PRECEDING) END AS hour_amount FROM b)
SELECT transaction_id, customer_id, event_ts, amount, minute_count, hour_count, hour_amount,
       CASE WHEN minute_count > 10 THEN 'MINUTE' WHEN hour_count > 50 THEN 'HOUR'
            WHEN hour_amount > 50000 THEN 'AMOUNT' END AS flag FROM c
"""


def fraud_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Staged fraud verdict of every payment: the first stage that fires names its type."""
    return conform(fraud.fraud_cascade(_tx(spark, base)),
                   FLAG_COLS + ", category string, velocity boolean, high_value boolean, card_testing boolean, "
                   "repetition boolean, night boolean, foreign boolean, three_sigma boolean, fraud_type string, "
                   "confidence double")


def payment_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Validate, run the cascade on valid payments, and give each payment its verdict."""
    rows = _distinct(spark, base)
    checked = pay.validation_errors(rows)
    valid = customer_payments(checked.where(F.col("error").isNull()).drop("error"))
    cascade = fraud.fraud_cascade(valid)
    out = pay.payment_verdicts(rows, cascade)
    return conform(out, "transaction_id string, customer_id bigint, amount decimal(15,2), event_ts timestamp, "
                        "error string, fraud_type string, verdict string")


def fraud_stats(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    detections = fraud.fraud_cascade(_tx(spark, base))
    return conform(pay.fraud_stats(detections, as_of, days),
                   "fraud_type string, detection_date date, detection_count bigint, avg_confidence double")


def spending_limit_alerts(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.spending_limit_alerts(_tx(spark, base), read_table(spark, base, "accounts")),
                   "transaction_id string, customer_id bigint, limit_kind string, prior_total decimal(25,2), "
                   "amount decimal(15,2), limit_value decimal(15,2)")


SPENDING_LIMIT_ALERTS_SQL = _TX + f"""
, s AS (SELECT p.*,
          (SELECT coalesce(sum(q.amount), 0) FROM tx q WHERE q.customer_id = p.customer_id AND q.status_norm = 'COMPLETED'
             AND {_EARLIER} AND q.event_ts::DATE = p.event_ts::DATE) AS day_total,
          (SELECT coalesce(sum(q.amount), 0) FROM tx q WHERE q.customer_id = p.customer_id AND q.status_norm = 'COMPLETED'
             AND {_EARLIER} AND date_trunc('month', q.event_ts) = date_trunc('month', p.event_ts)) AS month_total
        FROM tx p WHERE p.amount IS NOT NULL),
  l AS (SELECT s.*, CASE WHEN a.account_id IS NULL THEN 5000 ELSE a.daily_limit END AS dl,
               CASE WHEN a.account_id IS NULL THEN 50000 ELSE a.monthly_limit END AS ml
        FROM s LEFT JOIN accounts a ON a.account_id = s.customer_id)
SELECT transaction_id, customer_id, 'DAILY' AS limit_kind, day_total AS prior_total, amount, dl AS limit_value
FROM l WHERE day_total + amount > dl
UNION ALL
SELECT transaction_id, customer_id, 'MONTHLY', month_total, amount, ml FROM l WHERE month_total + amount > ml
"""


def transaction_notices(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.transaction_notices(_tx(spark, base)),
                   "transaction_id string, customer_id bigint, reason string")


TRANSACTION_NOTICES_SQL = _TX + f"""
SELECT transaction_id, customer_id, 'LARGE_TRANSACTION' AS reason FROM tx WHERE amount > 5000
UNION ALL
SELECT transaction_id, customer_id, 'FOREIGN_TRANSACTION' FROM tx
WHERE category LIKE '%international%' OR category LIKE '%foreign%'
UNION ALL
SELECT transaction_id, customer_id, 'NEW_CATEGORY' FROM tx p WHERE category IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM tx q WHERE q.customer_id = p.customer_id AND q.category = p.category
  AND q.status_norm = 'COMPLETED' AND {_EARLIER})
"""


def suspicious_vs_average(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return conform(fraud.suspicious_vs_average(_tx(spark, base), as_of),
                   "transaction_id string, customer_id bigint, event_ts timestamp, amount decimal(15,2), "
                   "customer_avg decimal(17,2)")


SUSPICIOUS_VS_AVERAGE_SQL = _TX + """
, m AS (SELECT customer_id, round(avg(amount), 2) AS customer_avg FROM tx WHERE amount IS NOT NULL GROUP BY 1)
SELECT transaction_id, customer_id, event_ts, amount, customer_avg FROM tx JOIN m USING (customer_id)
WHERE amount IS NOT NULL AND event_ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-03-31 00:00:00+00'
  AND amount > 5 * customer_avg
"""

KAFKA_COLS = "transaction_id string, kafka_partition int, kafka_offset bigint"


def transaction_risk_score(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.transaction_risk_score(_distinct(spark, base)),
                   KAFKA_COLS + ", risk_score double, hour int, day_of_week int, is_weekend boolean, time_of_day string")


TRANSACTION_RISK_SCORE_SQL = """
WITH t AS (SELECT *, lower(category) AS c, hour(event_ts) AS h FROM (SELECT DISTINCT * FROM payments))
SELECT transaction_id, kafka_partition, kafka_offset,
  least(1.0, CASE WHEN amount > 10000 THEN 0.5 WHEN amount > 5000 THEN 0.3 WHEN amount > 1000 THEN 0.1 ELSE 0 END
           + CASE WHEN c LIKE '%gambling%' OR c LIKE '%cash%' THEN 0.4 WHEN c LIKE '%online%' OR c LIKE '%crypto%'
                  THEN 0.2 ELSE 0 END + CASE WHEN h < 6 THEN 0.2 ELSE 0 END)::DOUBLE AS risk_score,
  h AS hour, dayofweek(event_ts) + 1 AS day_of_week, dayofweek(event_ts) IN (0, 6) AS is_weekend,
  CASE WHEN h BETWEEN 6 AND 11 THEN 'MORNING' WHEN h BETWEEN 12 AND 17 THEN 'AFTERNOON'
       WHEN h BETWEEN 18 AND 21 THEN 'EVENING' ELSE 'NIGHT' END AS time_of_day FROM t
"""


def screen_transactions(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.screen_transactions(_distinct(spark, base)),
                   KAFKA_COLS + ", score int, recommendation string, is_fraudulent boolean, reasons array<string>")


SCREEN_TRANSACTIONS_SQL = """
WITH t AS (SELECT *, least(100, 20 + CASE WHEN coalesce(amount > 10000, false) THEN 30 ELSE 0 END
                  + CASE WHEN coalesce(location.ip_address LIKE '10.%' OR location.ip_address LIKE '192.168.%', false)
                         THEN 10 ELSE 0 END) AS score FROM (SELECT DISTINCT * FROM payments))
SELECT transaction_id, kafka_partition, kafka_offset, score,
       CASE WHEN score > 75 THEN 'BLOCK' WHEN score > 50 THEN 'REVIEW' ELSE 'APPROVE' END AS recommendation,
       score > 75 AS is_fraudulent,
       CASE WHEN coalesce(amount > 50000, false) THEN ['Large transaction amount'] ELSE []::VARCHAR[] END AS reasons
FROM t
"""


def delivery_lag(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.delivery_lag(_distinct(spark, base)), KAFKA_COLS + ", lag_ms bigint, delayed boolean")


DELIVERY_LAG_SQL = """
SELECT transaction_id, kafka_partition, kafka_offset, l AS lag_ms, l > 5000 AS delayed
FROM (SELECT *, floor((epoch_us(broker_ts) - epoch_us(event_ts)) / 1000)::BIGINT AS l FROM (SELECT DISTINCT * FROM payments))
"""


def route_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route payments to overlapping feeds; with ``out`` each route is also written to its own folder."""
    routed = conform(pay.route_events(_distinct(spark, base)), KAFKA_COLS + ", route string")
    if out:
        pay.write_routes(routed, out)
    return routed


ROUTE_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT transaction_id, kafka_partition, kafka_offset, 'high_value' AS route FROM p WHERE amount > 10000
UNION ALL SELECT transaction_id, kafka_partition, kafka_offset, 'declined' FROM p WHERE upper(trim(status)) = 'DECLINED'
UNION ALL SELECT transaction_id, kafka_partition, kafka_offset, 'region_us' FROM p WHERE kafka_partition = 0
UNION ALL SELECT transaction_id, kafka_partition, kafka_offset, 'region_eu' FROM p WHERE kafka_partition = 1
"""


def customer_spending_summary(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.customer_spending_summary(read_table(spark, base, "accounts"), _distinct(spark, base)),
                   "account_id bigint, first_name string, last_name string, email string, completed_count bigint, "
                   "last_completed_ts timestamp, total_spending decimal(15,2), monthly_limit decimal(15,2), "
                   "spender_class string")


CUSTOMER_SPENDING_SUMMARY_SQL = """
WITH d AS (SELECT customer_id, count(*) AS n, max(event_ts) AS last_ts FROM (SELECT DISTINCT * FROM payments)
           WHERE upper(trim(status)) = 'COMPLETED' GROUP BY 1)
SELECT account_id, first_name, last_name, email, coalesce(n, 0) AS completed_count, last_ts AS last_completed_ts,
       total_spending, monthly_limit,
       CASE WHEN total_spending > 0.9 * monthly_limit THEN 'HIGH_SPENDER'
            WHEN total_spending > 0.5 * monthly_limit THEN 'MEDIUM_SPENDER' ELSE 'LOW_SPENDER' END AS spender_class
FROM accounts LEFT JOIN d ON d.customer_id = accounts.account_id
"""


def daily_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.daily_breakdown(_distinct(spark, base)),
                   "event_date date, txn_count bigint, total_amount decimal(25,2), avg_amount decimal(19,6), "
                   "max_amount decimal(15,2), min_amount decimal(15,2), category_sums map<string,decimal(25,2)>, "
                   "status_counts map<string,bigint>")


DAILY_BREAKDOWN_SQL = """
WITH p AS (SELECT *, lower(trim(category)) AS c, lower(trim(status)) AS s FROM (SELECT DISTINCT * FROM payments))
SELECT event_ts::DATE AS event_date, count(*) AS txn_count, coalesce(sum(amount), 0) AS total_amount,
  coalesce(avg(amount), 0) AS avg_amount, coalesce(max(amount), 0) AS max_amount, coalesce(min(amount), 0) AS min_amount,
  MAP {'electronics': coalesce(sum(amount) FILTER (WHERE c = 'electronics'), 0),
       'food': coalesce(sum(amount) FILTER (WHERE c = 'food'), 0),
       'clothing': coalesce(sum(amount) FILTER (WHERE c = 'clothing'), 0),
       'entertainment': coalesce(sum(amount) FILTER (WHERE c = 'entertainment'), 0),
       'health': coalesce(sum(amount) FILTER (WHERE c = 'health'), 0),
       'travel': coalesce(sum(amount) FILTER (WHERE c = 'travel'), 0),
       'other': coalesce(sum(amount) FILTER (WHERE c IS NOT NULL AND c NOT IN
                 ('electronics', 'food', 'clothing', 'entertainment', 'health', 'travel')), 0)} AS category_sums,
  MAP {'completed': count(*) FILTER (WHERE s = 'completed'), 'pending': count(*) FILTER (WHERE s = 'pending'),
       'failed': count(*) FILTER (WHERE s = 'failed'), 'refunded': count(*) FILTER (WHERE s = 'refunded')} AS status_counts
FROM p GROUP BY 1
"""


def status_stats(spark: SparkSession, base: str, day: str = "2025-03-15") -> DataFrame:
    start = F.lit(day).cast("date").cast("timestamp")
    that_day = _payments(spark, base).where((F.col("event_ts") >= start) & (F.col("event_ts") < start + F.expr("INTERVAL 1 DAY")))
    return conform(pay.status_stats(distinct_payments(that_day), day),
                   "status string, txn_count bigint, total_amount decimal(25,2)")


STATUS_STATS_SQL = """
SELECT upper(trim(status)) AS status, count(*) AS txn_count, sum(amount) AS total_amount
FROM (SELECT DISTINCT * FROM payments) WHERE event_ts::DATE = DATE '2025-03-15' GROUP BY 1
"""


def paginate_payments(spark: SparkSession, base: str, customer_id: int = 1, status: str | None = None,
                      page: int = 0, size: int = 20) -> DataFrame:
    mine = distinct_payments(_payments(spark, base).where(F.col("customer_id") == F.lit(customer_id)))
    return conform(pay.paginate_payments(mine, customer_id, status, page, size),
                   "position bigint, transaction_id string, event_ts timestamp, amount decimal(15,2), status string")


PAGINATE_PAYMENTS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY event_ts DESC, transaction_id DESC) AS position,
                      transaction_id, event_ts, amount, status
               FROM (SELECT DISTINCT * FROM payments) WHERE customer_id = 1) WHERE position <= 20
"""


def apply_defaults(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.apply_defaults(_payments(spark, base)),
                   "transaction_id string, customer_id bigint, amount decimal(15,2), currency string, status string, "
                   "event_ts timestamp")


APPLY_DEFAULTS_SQL = """
SELECT transaction_id, customer_id, amount,
       CASE WHEN currency IS NULL OR trim(currency) = '' THEN 'USD' ELSE currency END AS currency,
       CASE WHEN amount > 10000 THEN 'PENDING' WHEN status IS NULL OR trim(status) = '' THEN 'PENDING' ELSE status END AS status,
       event_ts
FROM payments WHERE customer_id IS NOT NULL AND amount IS NOT NULL
"""


def _account_store(spark: SparkSession, base: str, folder: str | None) -> SnapshotStore:
    return SnapshotStore(spark, folder or job_dir(spark, "account_store", fresh=True), read_table(spark, base, "accounts"))


def account_spend_update(spark: SparkSession, base: str, folder: str | None = None, batch: str = "payments") -> DataFrame:
    """Add the payments to the stored accounts. With ``folder`` the store stays, and applying ``batch`` again changes nothing."""
    store = _account_store(spark, base, folder)
    store.apply(lambda accounts: pay.account_spend_update(accounts, _distinct(spark, base)), batch)
    return conform(store.read(),
                   "account_id bigint, total_spending decimal(25,2), last_transaction_time timestamp, "
                   "accepted_count bigint, status string")


ACCOUNT_SPEND_UPDATE_SQL = """
WITH s AS (SELECT customer_id, sum(amount) AS spend, max(event_ts) AS last_ts, count(*) AS n
           FROM (SELECT DISTINCT * FROM payments)
           WHERE upper(trim(status)) = 'COMPLETED' AND customer_id IS NOT NULL AND amount > 0 GROUP BY 1)
SELECT account_id, total_spending + coalesce(spend, 0) AS total_spending,
       greatest(last_transaction_time, last_ts) AS last_transaction_time, coalesce(n, 0) AS accepted_count, status
FROM accounts LEFT JOIN s ON s.customer_id = accounts.account_id
"""


def customer_profile_refresh(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Replace the profile columns of the stored accounts by what all payments say now."""
    store = _account_store(spark, base, folder)
    store.apply(lambda accounts: pay.with_profiles(accounts, _distinct(spark, base)))
    return conform(store.read(),
                   "account_id bigint, transaction_count bigint, last_transaction_time timestamp, "
                   "total_spent decimal(25,2), avg_amount double")


CUSTOMER_PROFILE_REFRESH_SQL = """
WITH s AS (SELECT customer_id, count(*) AS n, max(event_ts) AS last_ts,
                  sum(amount) FILTER (WHERE upper(trim(status)) = 'COMPLETED') AS total,
                  avg(amount) FILTER (WHERE upper(trim(status)) = 'COMPLETED') AS mean
           FROM (SELECT DISTINCT * FROM payments) WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT account_id, coalesce(n, 0) AS transaction_count, last_ts AS last_transaction_time,
       coalesce(total, 0) AS total_spent, coalesce(mean, 0)::DOUBLE AS avg_amount
FROM accounts LEFT JOIN s ON s.customer_id = accounts.account_id
"""

SUMMARY_COLS = ("summary_date date, category string, transaction_count bigint, total_amount decimal(25,2), "
                "avg_amount double, min_amount decimal(15,2), max_amount decimal(15,2), unique_customers bigint")


def daily_summary_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Maintain the daily summary table: the first half of the days, then the rest, each as an upsert."""
    path = table or job_dir(spark, "daily_summary")
    tx = _distinct(spark, base)
    mid = tx.agg(F.percentile_approx(F.unix_micros("event_ts"), 0.5).alias("m"))
    first_half = tx.join(mid, F.unix_micros("event_ts") <= F.col("m"), "left_semi")
    pay.upsert_daily_summary(first_half, tx, path)
    pay.upsert_daily_summary(tx, tx, path)
    return conform(spark.read.parquet(path), SUMMARY_COLS)


DAILY_SUMMARY_UPSERT_SQL = """
SELECT event_ts::DATE AS summary_date, lower(trim(category)) AS category, count(*) AS transaction_count,
       sum(amount) AS total_amount, avg(amount)::DOUBLE AS avg_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT DISTINCT * FROM payments) WHERE upper(trim(status)) = 'COMPLETED' AND amount IS NOT NULL GROUP BY 1, 2
"""


def dead_letter_replay(spark: SparkSession, base: str) -> DataFrame:
    return conform(pay.dead_letter_replay(read_table(spark, base, "failed_messages")),
                   "id bigint, topic string, error_type string, recoverable boolean, action string, new_retry_count int")


DEAD_LETTER_REPLAY_SQL = """
WITH f AS (SELECT *, upper(trim(error_type)) AS e FROM failed_messages WHERE upper(trim(status)) IN ('FAILED', 'RETRYING')),
  a AS (SELECT *, CASE WHEN e = 'VALIDATION_ERROR' THEN 'MANUAL_REVIEW'
                       WHEN e = 'DESERIALIZATION_ERROR' THEN CASE WHEN coalesce(trim(message_value) LIKE '{%'
                            OR trim(message_value) LIKE '[%', false) THEN 'RETRY' ELSE 'MANUAL_REVIEW' END
                       ELSE 'RETRY' END AS a0 FROM f)
SELECT id, topic, error_type, coalesce(e IN ('TIMEOUT_ERROR', 'CONNECTION_ERROR', 'SQL_ERROR'), false) AS recoverable,
       CASE WHEN a0 = 'RETRY' AND retry_count >= 3 THEN 'MANUAL_REVIEW' ELSE a0 END AS action,
       CASE WHEN a0 = 'RETRY' AND retry_count < 3 THEN retry_count + 1 ELSE retry_count END AS new_retry_count
FROM a
"""


def retry_stats(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return conform(pay.retry_stats(read_table(spark, base, "failed_messages"), as_of),
                   "topic string, attempts bigint, last_attempt timestamp")


RETRY_STATS_SQL = """
SELECT topic, count(*) AS attempts, max(last_attempt_at) AS last_attempt FROM failed_messages
WHERE last_attempt_at >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND last_attempt_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY topic
"""

# --- windowed alerts (stream-capable transforms run here over the stored table) ---------------

WINDOW_COLS = "customer_id bigint, window_start timestamp, window_end timestamp"


def windowed_fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.windowed_fraud_alerts(_payments(spark, base)),
                   WINDOW_COLS + ", txn_count bigint, total_amount decimal(25,2), payment_methods bigint, "
                   "locations bigint, max_amount decimal(15,2), alert_type string, score int")


WINDOWED_FRAUD_ALERTS_SQL = """
WITH w AS (SELECT customer_id, time_bucket(INTERVAL '5 minutes', event_ts) AS window_start, count(*) AS txn_count,
                  sum(amount) AS total_amount, count(DISTINCT payment_method) AS payment_methods,
                  count(DISTINCT lower(trim(location.city))) AS locations, max(amount) AS max_amount
           FROM (SELECT DISTINCT * FROM payments) WHERE customer_id IS NOT NULL GROUP BY 1, 2),
  a AS (SELECT *, CASE WHEN txn_count > 10 THEN 'HIGH_FREQUENCY' WHEN coalesce(total_amount, 0) > 10000 THEN 'HIGH_VOLUME'
                       WHEN payment_methods > 2 THEN 'MULTIPLE_PAYMENT_METHODS' WHEN locations > 1 THEN 'MULTIPLE_LOCATIONS'
                       WHEN max_amount > 5000 THEN 'HIGH_AMOUNT' END AS alert_type FROM w)
SELECT customer_id, window_start, window_start + INTERVAL '5 minutes' AS window_end, txn_count, total_amount,
       payment_methods, locations, max_amount, alert_type,
       CASE WHEN txn_count > 20 THEN 10 WHEN coalesce(total_amount, 0) > 20000 THEN 9 WHEN txn_count > 15 THEN 8
            WHEN coalesce(total_amount, 0) > 15000 THEN 7 WHEN txn_count > 10 THEN 6 ELSE 5 END AS score
FROM a WHERE alert_type IS NOT NULL
"""


def high_value_alerts(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.high_value_alerts(_payments(spark, base)),
                   "alert_id string, transaction_id string, customer_id bigint, amount decimal(15,2), "
                   "event_ts timestamp, alert_type string, severity string")


def burst_alerts(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.burst_alerts(_payments(spark, base)),
                   WINDOW_COLS + ", txn_count bigint, alert_type string, severity string")


BURST_ALERTS_SQL = """
SELECT customer_id, time_bucket(INTERVAL '5 minutes', event_ts) AS window_start,
       time_bucket(INTERVAL '5 minutes', event_ts) + INTERVAL '5 minutes' AS window_end, count(*) AS txn_count,
       'POTENTIAL_FRAUD' AS alert_type, 'CRITICAL' AS severity
FROM (SELECT DISTINCT * FROM payments) WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 10
"""


def hourly_spending(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.hourly_spending(_payments(spark, base)),
                   WINDOW_COLS + ", total_amount decimal(25,2), txn_count bigint")


_HOURLY = """
WITH h AS (SELECT customer_id, time_bucket(INTERVAL '1 hour', event_ts) AS window_start,
                  time_bucket(INTERVAL '1 hour', event_ts) + INTERVAL '1 hour' AS window_end,
                  sum(amount) AS total_amount, count(*) AS txn_count
           FROM (SELECT DISTINCT * FROM payments) WHERE customer_id IS NOT NULL GROUP BY 1, 2)
"""

HOURLY_SPENDING_SQL = _HOURLY + "SELECT * FROM h"


def spending_alerts(spark: SparkSession, base: str, threshold=50_000) -> DataFrame:
    hourly = windows.hourly_spending(_payments(spark, base))
    return conform(windows.spending_alerts(hourly, threshold),
                   "customer_id bigint, window_start timestamp, total_amount decimal(25,2), alert_type string, "
                   "severity string")


SPENDING_ALERTS_SQL = _HOURLY + """
SELECT customer_id, window_start, total_amount, 'EXCESSIVE_SPENDING' AS alert_type, 'HIGH' AS severity
FROM h WHERE total_amount > 50000
"""


def category_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.category_window_counts(_payments(spark, base)),
                   "window_start timestamp, window_end timestamp, category string, txn_count bigint")


CATEGORY_WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL '30 minutes', event_ts) AS window_start,
       time_bucket(INTERVAL '30 minutes', event_ts) + INTERVAL '30 minutes' AS window_end,
       lower(trim(category)) AS category, count(*) AS txn_count
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2, 3
"""


def stream_table_join(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.stream_table_join(_payments(spark, base), read_table(spark, base, "accounts")),
                   "transaction_id string, customer_id bigint, amount decimal(15,2), event_ts timestamp, tier string, "
                   "loyalty_points int")


STREAM_TABLE_JOIN_SQL = """
WITH a AS (SELECT account_id, arg_max(tier, updated_at) AS tier, arg_max(loyalty_points, updated_at) AS loyalty_points
           FROM accounts GROUP BY 1)
SELECT transaction_id, customer_id, amount, event_ts, tier, loyalty_points
FROM (SELECT DISTINCT * FROM payments) p JOIN a ON a.account_id = p.customer_id
"""


def window_state_range(spark: SparkSession, base: str, as_of: str = AS_OF, span_hours: int = 24) -> DataFrame:
    hourly = windows.hourly_spending(_payments(spark, base))
    return conform(windows.window_state_range(hourly, as_of, span_hours),
                   "customer_id bigint, total_amount decimal(35,2), window_count bigint, window_starts array<timestamp>")


WINDOW_STATE_RANGE_SQL = _HOURLY + """
SELECT customer_id, sum(total_amount) AS total_amount, count(*) AS window_count, list_sort(list(window_start)) AS window_starts
FROM h WHERE window_start >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND window_start < TIMESTAMPTZ '2025-03-31 00:00:00+00'
GROUP BY 1
"""


def window_state_top(spark: SparkSession, base: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    hourly = windows.hourly_spending(_payments(spark, base))
    return conform(windows.window_state_top(hourly, as_of, k), "rank int, customer_id bigint, total_amount decimal(35,2)")


WINDOW_STATE_TOP_SQL = _HOURLY + """
SELECT row_number() OVER (ORDER BY t DESC NULLS LAST, customer_id) AS rank, customer_id, t AS total_amount
FROM (SELECT customer_id, sum(total_amount) AS t FROM h
      WHERE window_start >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND window_start < TIMESTAMPTZ '2025-03-31 00:00:00+00'
      GROUP BY 1) ORDER BY t DESC NULLS LAST, customer_id LIMIT 10
"""


def account_blocking(spark: SparkSession, base: str) -> DataFrame:
    """Block accounts with fraudulent payments; writes the accounts snapshot to a new shared folder and reads it back."""
    path = job_dir(spark, "blocked_accounts", fresh=True)
    pay.block_accounts(read_table(spark, base, "accounts"), read_table(spark, base, "fraud_detections")).write.parquet(path)
    return conform(spark.read.parquet(path), "account_id bigint, status string, block_reason string, blocked_at timestamp")


ACCOUNT_BLOCKING_SQL = """
SELECT account_id, CASE WHEN n IS NULL THEN status ELSE 'BLOCKED' END AS status,
       CASE WHEN n IS NOT NULL THEN 'FRAUD_SUSPICION' END AS block_reason, blocked_at
FROM accounts LEFT JOIN (SELECT customer_id, count(*) AS n, max(detected_at) AS blocked_at FROM fraud_detections GROUP BY 1)
     ON account_id = customer_id
"""


def joined_values(spark: SparkSession, base: str) -> DataFrame:
    """All currencies of the payments as one sorted text."""
    return pay.joined_values(_payments(spark, base)).withColumnRenamed("joined", "currencies")


JOINED_VALUES_SQL = """
SELECT '[' || coalesce(string_agg(currency, ', ' ORDER BY encode(currency)), '') || ']' AS currencies
FROM (SELECT DISTINCT currency FROM payments WHERE currency IS NOT NULL)
"""


def fraud_rule_quality(spark: SparkSession, base: str) -> DataFrame:
    return conform(fraud.fraud_rule_quality(read_table(spark, base, "fraud_detections"), _distinct(spark, base)),
                   "level string, fraud_type string, flagged bigint, confirmed bigint, refuted bigint, precision double, "
                   "recall double")


FRAUD_RULE_QUALITY_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, is_fraud FROM payments),
     f AS (SELECT DISTINCT transaction_id, upper(trim(fraud_type)) AS fraud_type, is_fraud
           FROM fraud_detections JOIN p USING (transaction_id)),
     r AS (SELECT 'type' AS level, fraud_type, count(*) AS flagged, count(*) FILTER (is_fraud = 1) AS confirmed,
                  count(*) FILTER (is_fraud = 0) AS refuted FROM f GROUP BY 2
           UNION ALL
           SELECT 'all', 'ALL', count(*), count(*) FILTER (is_fraud = 1), count(*) FILTER (is_fraud = 0)
           FROM (SELECT DISTINCT transaction_id, is_fraud FROM f))
SELECT r.*, confirmed / nullif(confirmed + refuted, 0) AS precision,
       confirmed / nullif((SELECT count(*) FROM p WHERE is_fraud = 1), 0) AS recall FROM r
"""
