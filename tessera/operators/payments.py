"""Payment validation, scoring, reports and account maintenance.

Maintenance jobs are snapshot functions: they take the current table and
return the next one; the ``apply_*`` / ``upsert_*`` helpers persist that
snapshot idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import blank, calendar_features, norm_lower, norm_upper

AMT, TS, KEY, ID = "amount", "event_ts", "customer_id", "transaction_id"

# Categories with their own key in the daily breakdown; other non-null categories go to 'other'.
BREAKDOWN_CATEGORIES = ("electronics", "food", "clothing", "entertainment", "health", "travel")
# Statuses counted in the daily breakdown.
BREAKDOWN_STATUSES = ("completed", "pending", "failed", "refunded")
# Private address prefixes that raise a screening score.
PRIVATE_IP_PREFIXES = ("10.", "192.168.")
# Dead-letter error types that a later attempt can fix.
RECOVERABLE_ERRORS = ("TIMEOUT_ERROR", "CONNECTION_ERROR", "SQL_ERROR")


# --- validation ----------------------------------------------------------------

def validation_errors(tx: DataFrame, max_amount=1_000_000) -> DataFrame:
    """Add ``error``: the first failed rule of a payment, null when it is valid."""
    amount = F.col(AMT)
    first = (F.when(blank(ID), "missing_transaction_id")
             .when(blank(F.col(KEY).cast("string")), "missing_customer_id")
             .when(amount.isNull() | (amount <= 0), "invalid_amount")
             .when(amount > max_amount, "amount_over_limit")
             .when(blank("category"), "missing_category"))
    return tx.withColumn("error", first)


def payment_verdicts(tx: DataFrame, cascade: DataFrame) -> DataFrame:
    """FAILED for invalid payments, FRAUD_DETECTED when a cascade stage fires, else COMPLETED."""
    checked = validation_errors(tx)
    fraud = cascade.select(ID, "fraud_type")
    out = checked.join(fraud, ID, "left")
    verdict = (F.when(F.col("error").isNotNull(), "FAILED")
               .when(F.col("fraud_type").isNotNull(), "FRAUD_DETECTED").otherwise("COMPLETED"))
    return out.withColumn("verdict", verdict).withColumn(
        "fraud_type", F.when(F.col("error").isNull(), F.col("fraud_type")))


# --- stateless scores ------------------------------------------------------------

def transaction_risk_score(tx: DataFrame) -> DataFrame:
    a = F.coalesce(F.col(AMT), F.lit(0))
    cat = F.coalesce(F.lower(F.col("category")), F.lit(""))
    amount_part = F.when(a > 10_000, 0.5).when(a > 5000, 0.3).when(a > 1000, 0.1).otherwise(0.0)
    word_part = (F.when(cat.contains("gambling") | cat.contains("cash"), 0.4)
                 .when(cat.contains("online") | cat.contains("crypto"), 0.2).otherwise(0.0))
    hour_part = F.when(F.hour(TS) < 6, 0.2).otherwise(0.0)
    score = F.least(F.lit(1.0), F.round(amount_part + word_part + hour_part, 10))
    return calendar_features(tx.withColumn("risk_score", score), TS)


def screen_transactions(tx: DataFrame) -> DataFrame:
    ip = F.col("location.ip_address")
    private = F.lit(False)
    for prefix in PRIVATE_IP_PREFIXES:
        private = private | F.coalesce(ip.startswith(prefix), F.lit(False))
    big = F.coalesce(F.col(AMT) > 10_000, F.lit(False))
    score = F.least(F.lit(100), F.lit(20) + F.when(big, 30).otherwise(0) + F.when(private, 10).otherwise(0))
    return (tx.withColumn("score", score)
            .withColumn("recommendation", F.when(F.col("score") > 75, "BLOCK").when(F.col("score") > 50, "REVIEW")
                        .otherwise("APPROVE"))
            .withColumn("is_fraudulent", F.col("score") > 75)
            .withColumn("reasons", F.when(F.coalesce(F.col(AMT) > 50_000, F.lit(False)),
                                          F.array(F.lit("Large transaction amount")))
                        .otherwise(F.array().cast("array<string>"))))


def delivery_lag(tx: DataFrame, slow_ms: int = 5000) -> DataFrame:
    lag_us = F.unix_micros("broker_ts") - F.unix_micros(TS)
    lag_ms = F.floor(lag_us / F.lit(1000)).cast("bigint")
    return tx.withColumn("lag_ms", lag_ms).withColumn("delayed", F.col("lag_ms") > slow_ms)


def route_events(tx: DataFrame) -> DataFrame:
    """One row per payment and matching downstream route; routes may overlap."""
    routes = F.array(
        F.when(F.col(AMT) > 10_000, F.lit("high_value")),
        F.when(norm_upper("status") == "DECLINED", F.lit("declined")),
        F.when(F.col("kafka_partition") == 0, F.lit("region_us")),
        F.when(F.col("kafka_partition") == 1, F.lit("region_eu")))
    return tx.withColumn("route", F.explode(F.filter(routes, lambda r: r.isNotNull())))


def write_routes(routed: DataFrame, folder: str) -> None:
    """Write each route to its own folder (``route=<name>``)."""
    routed.write.mode("overwrite").partitionBy("route").parquet(folder)


# --- reports ---------------------------------------------------------------------

def customer_spending_summary(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    done = (tx.where(norm_upper("status") == "COMPLETED").groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("completed_count"), F.max(TS).alias("last_completed_ts")))
    joined = accounts.join(done, accounts["account_id"] == done[KEY], "left")
    limit = F.col("monthly_limit")
    cls = (F.when(F.col("total_spending") > limit * F.lit(0.9), "HIGH_SPENDER")
           .when(F.col("total_spending") > limit * F.lit(0.5), "MEDIUM_SPENDER").otherwise("LOW_SPENDER"))
    return (joined.withColumn("completed_count", F.coalesce("completed_count", F.lit(0)))
            .withColumn("spender_class", cls))


def daily_breakdown(tx: DataFrame) -> DataFrame:
    cat, status = norm_lower("category"), norm_lower("status")
    amt = F.col(AMT)
    known = F.lit(False)
    for c in BREAKDOWN_CATEGORIES:
        known = known | (cat == c)
    cat_sums = []
    for c in BREAKDOWN_CATEGORIES:
        cat_sums += [F.lit(c), F.coalesce(F.sum(F.when(cat == c, amt)), F.lit(0)).cast("decimal(25,2)")]
    cat_sums += [F.lit("other"),
                 F.coalesce(F.sum(F.when(cat.isNotNull() & ~known, amt)), F.lit(0)).cast("decimal(25,2)")]
    status_counts = []
    for s in BREAKDOWN_STATUSES:
        status_counts += [F.lit(s), F.count_if(status == s)]
    zero = F.lit(0)
    return (tx.groupBy(F.to_date(TS).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum(amt), zero).alias("total_amount"),
                 F.coalesce(F.avg(amt), zero).alias("avg_amount"),
                 F.coalesce(F.max(amt), zero).alias("max_amount"),
                 F.coalesce(F.min(amt), zero).alias("min_amount"),
                 F.create_map(*cat_sums).alias("category_sums"),
                 F.create_map(*status_counts).alias("status_counts")))


def status_stats(tx: DataFrame, day) -> DataFrame:
    return (tx.where(F.to_date(TS) == F.lit(day).cast("date"))
            .groupBy(norm_upper("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(AMT).alias("total_amount")))


def fraud_stats(detections: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Detections per fraud type and day over the last ``days`` days, with mean confidence."""
    end = F.lit(as_of).cast("timestamp")
    recent = detections.where(F.col("fraud_type").isNotNull()
                              & (F.col(TS) >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col(TS) < end))
    return (recent.groupBy("fraud_type", F.to_date(TS).alias("detection_date"))
            .agg(F.count(F.lit(1)).alias("detection_count"), F.avg("confidence").alias("avg_confidence"))
            .orderBy(F.desc("detection_date"), F.desc("detection_count"), "fraud_type"))


def paginate_payments(tx: DataFrame, customer_id, status=None, page: int = 0, size: int = 20) -> DataFrame:
    """Rows ``page*size+1 .. (page+1)*size`` of a customer's payments, newest first.

    Payments are counted per day first, and only the days that the page touches are sorted, so a
    late page of a customer with very many payments costs no more than an early one.
    """
    size = max(1, min(int(size), 100))
    first = max(0, int(page)) * size
    rows = tx.where(F.col(KEY) == F.lit(customer_id))
    if status is not None:
        rows = rows.where(norm_upper("status") == str(status).strip().upper())
    rows = rows.withColumn("_day", F.coalesce(F.to_date(TS), F.lit("0001-01-01").cast("date")))
    newer = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
            .where((F.col("_newer") < first + size) & (F.col("_newer") + F.col("_n") > first)))
    in_day = F.row_number().over(Window.partitionBy("_day").orderBy(F.desc(TS), F.desc(ID)))
    numbered = rows.join(days, "_day").withColumn("position", (F.col("_newer") + in_day).cast("bigint"))
    return numbered.where((F.col("position") > first) & (F.col("position") <= first + size)).drop("_day", "_n", "_newer")


def apply_defaults(tx: DataFrame, large=10_000) -> DataFrame:
    kept = tx.where(F.col(KEY).isNotNull() & F.col(AMT).isNotNull())
    status = F.when(blank("status"), F.lit("PENDING")).otherwise(F.col("status"))
    status = F.when(F.col(AMT) > large, F.lit("PENDING")).otherwise(status)
    currency = F.when(blank("currency"), F.lit("USD")).otherwise(F.col("currency"))
    return kept.withColumn("status", status).withColumn("currency", currency)


def default_counts(tx: DataFrame) -> DataFrame:
    """Kept and dropped row counts of ``apply_defaults`` in one pass."""
    keep = F.col(KEY).isNotNull() & F.col(AMT).isNotNull()
    return tx.agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped"))


def write_store_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a relational table in batches of 1000."""
    (df.write.mode("append").option("batchsize", 1000)
     .jdbc(url, table, properties=properties or {}))


# --- account maintenance -------------------------------------------------------------

def accepted_payments(tx: DataFrame) -> DataFrame:
    return tx.where((norm_upper("status") == "COMPLETED") & F.col(KEY).isNotNull() & (F.col(AMT) > 0))


def account_spend_update(accounts: DataFrame, tx: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Add accepted spend to each account's stored total and move its last time forward.

    ``flagged`` (customer ids with a fraud verdict), when given, marks those accounts BLOCKED.
    """
    spend = (accepted_payments(tx).groupBy(KEY)
             .agg(F.sum(AMT).alias("_spend"), F.max(TS).alias("_last"), F.count(F.lit(1)).alias("accepted_count")))
    accounts = accounts.drop("accepted_count")
    out = accounts.join(spend, accounts["account_id"] == spend[KEY], "left").drop(KEY)
    out = (out.withColumn("total_spending", (F.col("total_spending") + F.coalesce("_spend", F.lit(0))).cast("decimal(25,2)"))
           .withColumn("last_transaction_time", F.greatest("last_transaction_time", "_last"))
           .withColumn("accepted_count", F.coalesce("accepted_count", F.lit(0)).cast("bigint")))
    if flagged is not None:
        blocked = flagged.select(F.col(KEY).alias("_blocked_id")).distinct()
        out = (out.join(blocked, out["account_id"] == blocked["_blocked_id"], "left")
               .withColumn("status", F.when(F.col("_blocked_id").isNotNull(), F.lit("BLOCKED"))
                           .otherwise(F.col("status"))).drop("_blocked_id"))
    return out.drop("_spend", "_last")


def customer_profile_refresh(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Recompute count and last time over all payments, total and mean over completed ones."""
    done = norm_upper("status") == "COMPLETED"
    prof = (tx.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.max(TS).alias("last_transaction_time"),
                 F.sum(F.when(done, F.col(AMT))).alias("total_spent"),
                 F.avg(F.when(done, F.col(AMT))).cast("double").alias("avg_amount")))
    out = accounts.select("account_id").join(prof, F.col("account_id") == prof[KEY], "left")
    return (out.withColumn("transaction_count", F.coalesce("transaction_count", F.lit(0)))
            .withColumn("total_spent", F.coalesce("total_spent", F.lit(0)))
            .withColumn("avg_amount", F.coalesce("avg_amount", F.lit(0.0))))


def with_profiles(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """``accounts`` with the columns of ``customer_profile_refresh`` in place of earlier ones."""
    profiles = customer_profile_refresh(accounts, tx).drop(KEY)
    kept = [c for c in accounts.columns if c == "account_id" or c not in profiles.columns]
    return accounts.select(*kept).join(profiles, "account_id")


def daily_summary(tx: DataFrame) -> DataFrame:
    """Completed payments per UTC day and category (category trimmed and lower-cased)."""
    done = tx.where((norm_upper("status") == "COMPLETED") & F.col(AMT).isNotNull())
    return (done.groupBy(F.to_date(TS).alias("summary_date"), norm_lower("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(AMT).alias("total_amount"),
                 F.avg(AMT).cast("double").alias("avg_amount"), F.min(AMT).alias("min_amount"),
                 F.max(AMT).alias("max_amount"), F.countDistinct(KEY).alias("unique_customers")))


def upsert_daily_summary(tx_batch: DataFrame, all_tx: DataFrame, table_path: str) -> None:
    """Recompute the days a batch touches from all payments and replace only those day partitions."""
    days = tx_batch.select(F.to_date(TS).alias("summary_date")).distinct()
    touched = all_tx.join(days, F.to_date(all_tx[TS]) == days["summary_date"], "left_semi")
    (daily_summary(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("summary_date").parquet(table_path))


# --- dead letters ----------------------------------------------------------------------

def dead_letter_replay(failed: DataFrame, max_attempts: int = 3) -> DataFrame:
    status, err = norm_upper("status"), norm_upper("error_type")
    open_rows = failed.where(status.isin("FAILED", "RETRYING"))
    looks_json = F.coalesce(F.trim("message_value").startswith("{") | F.trim("message_value").startswith("["),
                            F.lit(False))
    action = (F.when(err == "VALIDATION_ERROR", "MANUAL_REVIEW")
              .when(err == "DESERIALIZATION_ERROR", F.when(looks_json, "RETRY").otherwise("MANUAL_REVIEW"))
              .otherwise("RETRY"))
    action = F.when((action == "RETRY") & (F.col("retry_count") >= max_attempts), "MANUAL_REVIEW").otherwise(action)
    return (open_rows.withColumn("recoverable", F.coalesce(err.isin(*RECOVERABLE_ERRORS), F.lit(False)))
            .withColumn("action", action)
            .withColumn("new_retry_count", F.when(F.col("action") == "RETRY", F.col("retry_count") + 1)
                        .otherwise(F.col("retry_count"))))


def replay_updates(decisions: DataFrame, now) -> DataFrame:
    """Status updates of a replay run: RETRYING or MANUAL_REVIEW, stamped with the attempt time."""
    return decisions.select("id", F.when(F.col("action") == "RETRY", "RETRYING").otherwise("MANUAL_REVIEW")
                            .alias("status"), F.col("new_retry_count").alias("retry_count"),
                            F.lit(now).cast("timestamp").alias("last_attempt_at"))


def retry_messages(decisions: DataFrame) -> DataFrame:
    """Payloads to republish to their origin topic (key, value, topic) for RETRY decisions."""
    return decisions.where(F.col("action") == "RETRY").select("topic", F.col("message_key").alias("key"),
                                                              F.col("message_value").alias("value"))


def retry_stats(failed: DataFrame, as_of) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    recent = failed.where((F.col("last_attempt_at") >= end - F.expr("INTERVAL 1 DAY"))
                          & (F.col("last_attempt_at") < end))
    return recent.groupBy("topic").agg(F.count(F.lit(1)).alias("attempts"),
                                       F.max("last_attempt_at").alias("last_attempt"))


def block_accounts(accounts: DataFrame, detections: DataFrame, reason: str = "FRAUD_SUSPICION") -> DataFrame:
    """Accounts with a fraud detection become BLOCKED, at the time of the latest one; others keep their status."""
    latest = detections.groupBy(F.col("customer_id").alias("account_id")).agg(F.max("detected_at").alias("blocked_at"), F.lit(True).alias("_hit"))
    return (accounts.join(latest, "account_id", "left")
            .withColumn("status", F.when(F.col("_hit"), "BLOCKED").otherwise(F.col("status")))
            .withColumn("block_reason", F.when(F.col("_hit"), reason)).drop("_hit"))


def joined_values(tx: DataFrame, column: str = "currency") -> DataFrame:
    """All values of a column with few of them, sorted, as one text: ``[EUR, USD]``."""
    values = F.array_sort(F.collect_set(column))
    return tx.select(column).distinct().agg(F.concat(F.lit("["), F.concat_ws(", ", values), F.lit("]")).alias("joined"))
