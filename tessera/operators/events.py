"""Web and app event reports, validation and retention.

Inputs are the events of ``tessera.sources.inputs.distinct_events`` (one row per
event id, ``event_type`` trimmed and lower-cased) unless a function says it
reads every raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import EARTH_RADIUS_M, blank, haversine_m, json_number, json_object, json_text

# Event types the event schema accepts, exactly as stored.
EVENT_TYPES = ("view", "click", "search", "purchase", "login", "logout", "signup", "cart_add", "cart_remove",
               "checkout")


def _valid_duration():
    return F.when(F.col("duration_ms") >= 0, F.col("duration_ms"))


def event_type_stats(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("event_count"), F.avg(_valid_duration()).alias("avg_duration_ms"),
                 F.countDistinct("user_id").alias("unique_users")))


def device_location_stats(events: DataFrame) -> DataFrame:
    return (events.groupBy("device_type", "country")
            .agg(F.count(F.lit(1)).alias("event_count"), F.avg(_valid_duration()).alias("avg_duration_ms")))


def daily_type_users(events: DataFrame, start_date=None, end_date=None) -> DataFrame:
    day = F.to_date("event_ts")
    if start_date is not None:
        events = events.where(day >= F.lit(start_date).cast("date"))
    if end_date is not None:
        events = events.where(day <= F.lit(end_date).cast("date"))
    return (events.groupBy(day.alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct("user_id").alias("unique_users")))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.to_date("event_ts").alias("event_date"), F.hour("event_ts").alias("hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count")))


def payload_category_summary(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Per payload category of one event type: events, distinct users and price total."""
    v = json_object("event_data")
    rows = (events.where(F.col("event_type") == event_type)
            .select("user_id", json_text(v, "$.category").alias("category"),
                    json_number(v, "$.price").alias("price"))
            .where(F.col("category").isNotNull()))
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("event_count"), F.countDistinct("user_id").alias("unique_users"),
                 F.sum("price").alias("price_total")))


def user_activity(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Per account: profile, totals, counts by type and first/last activity; quiet accounts kept."""
    known = events.where(F.col("user_id").isNotNull())
    per_type = (known.where(F.col("event_type").isNotNull()).groupBy("user_id", "event_type")
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("tc")))
    totals = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"),
                                          F.min("event_ts").alias("first_event_ts"),
                                          F.max("event_ts").alias("last_event_ts"))
    stats = totals.join(per_type, "user_id", "left")
    out = accounts.join(stats, accounts["account_id"] == stats["user_id"], "left")
    return (out.withColumn("total_events", F.coalesce("total_events", F.lit(0)))
            .withColumn("type_counts", F.coalesce("tc", F.create_map().cast("map<string,bigint>"))))


def users_by_country(accounts: DataFrame, since="2019-01-01") -> DataFrame:
    return (accounts.where(F.col("registration_date") >= F.lit(since).cast("date")).groupBy("country")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.upper(F.trim("status")) == "ACTIVE").alias("active_users")))


def top_active_users(events: DataFrame, event_type: str = "view", start=None, end=None, k: int = 10) -> DataFrame:
    rows = events.where((F.col("event_type") == event_type) & F.col("user_id").isNotNull())
    if start is not None:
        rows = rows.where(F.col("event_ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("event_ts") < F.lit(end).cast("timestamp"))
    order = [F.desc("event_count"), F.desc("last_event_ts"), F.asc("user_id")]
    top = (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"), F.max("event_ts").alias("last_event_ts"))
           .orderBy(*order).limit(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def product_purchase_events(events: DataFrame, product_id=100001) -> DataFrame:
    v = json_object("event_data")
    pid = json_number(v, "$.product_id", "decimal(38,8)")
    return events.where((F.col("event_type") == "purchase") & (pid == F.lit(product_id)))


def unprocessed_tagged_events(events: DataFrame, tags=("promo", "vip")) -> DataFrame:
    wanted = F.array(*[F.lit(t) for t in tags])
    matched = F.array_sort(F.array_intersect(F.col("tags"), wanted))
    return (events.where(F.col("processed") == F.lit(False)).withColumn("matched", matched)
            .where(F.size(F.col("matched")) > 0))


def geo_near(events: DataFrame, lon: float = 0.0, lat: float = 0.0, max_m: float = 1_000_000.0) -> DataFrame:
    """Events within ``max_m`` metres of (lon, lat), nearest first.

    A latitude band that must contain every match is applied first; Parquet
    can skip row groups on the nested field before any distance is computed.
    """
    rows = events.where(F.col("location.longitude").isNotNull() & F.col("location.latitude").isNotNull())
    band = max_m / EARTH_RADIUS_M * 57.29577951308232
    if band < 180:
        rows = rows.where(F.col("location.latitude").between(lat - band - 1e-9, lat + band + 1e-9))
    d = haversine_m(F.lit(lon), F.lit(lat), F.col("location.longitude"), F.col("location.latitude"))
    return (rows.select("event_id", F.col("location.longitude").alias("longitude"),
                        F.col("location.latitude").alias("latitude"), d.alias("distance_m"))
            .where(F.col("distance_m") <= max_m).orderBy("distance_m", "event_id"))


def validate_events(raw_events: DataFrame) -> DataFrame:
    """Check every raw row against the event rules; ``errors`` lists all failures in rule order."""
    dupes = F.count(F.lit(1)).over(Window.partitionBy("event_id"))
    rows = raw_events.withColumn("_n", dupes)
    checks = [
        F.when(blank("event_id"), F.lit("missing_event_id")),
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id")),
        F.when(F.col("event_type").isNull(), F.lit("missing_event_type")),
        F.when(F.col("event_ts").isNull(), F.lit("missing_event_ts")),
        F.when(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES), F.lit("invalid_event_type")),
        F.when(F.col("event_id").isNotNull() & (F.col("_n") > 1), F.lit("duplicate_event_id")),
    ]
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return rows.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0).drop("_n")


def retention_actions(events: DataFrame, as_of="2025-04-01 00:00:00", ttl_days: int = 90,
                      purge_unprocessed: bool = True) -> DataFrame:
    """KEEP, EXPIRE (older than the TTL) or DELETE_UNPROCESSED for every distinct event row."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {ttl_days} DAYS")
    action = F.when(F.col("event_ts") < cutoff, "EXPIRE")
    if purge_unprocessed:
        action = action.when(~F.coalesce(F.col("processed"), F.lit(False)), "DELETE_UNPROCESSED")
    return events.withColumn("action", action.otherwise("KEEP"))


def apply_retention(actions: DataFrame, keep_path: str, archive_path: str) -> None:
    """Write the KEEP rows as the new event table and archive the removed rows."""
    actions.where(F.col("action") == "KEEP").drop("action").write.mode("overwrite").parquet(keep_path)
    actions.where(F.col("action") != "KEEP").write.mode("overwrite").partitionBy("action").parquet(archive_path)


def user_type_behavior(events: DataFrame) -> DataFrame:
    """Frequency, mean payload price and last time of every user and event type; anonymous events are left out."""
    price = json_number(json_object("event_data"), "$.price")
    return (events.where(F.col("user_id").isNotNull()).withColumn("price", price).groupBy("user_id", "event_type")
            .agg(F.count(F.lit(1)).alias("frequency"), F.avg("price").alias("avg_price"),
                 F.max("event_ts").alias("last_activity")))


def session_parts(user_events: DataFrame) -> DataFrame:
    """What some events say about their sessions. Parts of one session can be added up in any order."""
    first = lambda name: F.min(F.when(F.col(name).isNotNull(), F.struct("event_ts", "event_id", F.col(name).alias("value"))))
    return (user_events.groupBy("session_id")
            .agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.count(F.lit(1)).alias("event_count"),
                 first("user_id").alias("first_user"), first("device_type").alias("first_device")))


def user_sessions(parts: DataFrame) -> DataFrame:
    """One record per session with a known user: start, end, length, and the first user and device that its events name."""
    whole = (parts.groupBy("session_id")
             .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("event_count").alias("event_count"),
                  F.min("first_user").alias("first_user"), F.min("first_device").alias("first_device")))
    seconds = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1_000_000)
    return (whole.where("first_user is not null")
            .select("session_id", F.col("first_user.value").alias("user_id"), "start_ts", "end_ts", seconds.alias("duration_seconds"),
                    F.col("first_device.value").alias("device_type"), "event_count"))


def daily_registrations(accounts: DataFrame, start=None, end=None) -> DataFrame:
    """New accounts per registration date, both ends of the range included, in order of date."""
    day = F.col("registration_date").cast("date")
    rows = accounts.where(day.isNotNull())
    if start is not None:
        rows = rows.where(day >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(day <= F.lit(end).cast("date"))
    return (rows.groupBy(day.alias("registration_date")).agg(F.count(F.lit(1)).alias("registrations"))
            .orderBy("registration_date"))
