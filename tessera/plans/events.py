"""Web-event jobs: reports, payload queries, validation, retention and windowed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import conform
from tessera.operators import events as ev
from tessera.session import job_dir
from tessera.sources.inputs import distinct_events, distinct_rows
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import stores, windows


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_events")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return distinct_events(_raw(spark, base))


_EV = """
WITH e AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM (SELECT DISTINCT * FROM user_events))
"""


def event_type_stats(spark: SparkSession, base: str) -> DataFrame:
    return conform(ev.event_type_stats(_events(spark, base)),
                   "event_type string, event_count bigint, avg_duration_ms double, unique_users bigint")


EVENT_TYPE_STATS_SQL = _EV + """
SELECT event_type, count(*) AS event_count, avg(duration_ms) FILTER (WHERE duration_ms >= 0) AS avg_duration_ms,
       count(DISTINCT user_id) AS unique_users FROM e GROUP BY 1
"""


def device_location_stats(spark: SparkSession, base: str) -> DataFrame:
    return conform(ev.device_location_stats(_events(spark, base)),
                   "device_type string, country string, event_count bigint, avg_duration_ms double")


DEVICE_LOCATION_STATS_SQL = _EV + """
SELECT device_type, country, count(*) AS event_count, avg(duration_ms) FILTER (WHERE duration_ms >= 0) AS avg_duration_ms
FROM e GROUP BY 1, 2
"""


def daily_type_users(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    return conform(ev.daily_type_users(_events(spark, base), start_date, end_date),
                   "event_date date, event_type string, event_count bigint, unique_users bigint")


DAILY_TYPE_USERS_SQL = _EV + """
SELECT event_ts::DATE AS event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM e GROUP BY 1, 2
"""


def hourly_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return conform(ev.hourly_event_counts(_events(spark, base)),
                   "event_date date, hour int, event_type string, event_count bigint")


HOURLY_EVENT_COUNTS_SQL = _EV + """
SELECT event_ts::DATE AS event_date, hour(event_ts) AS hour, event_type, count(*) AS event_count FROM e GROUP BY 1, 2, 3
"""


def payload_category_summary(spark: SparkSession, base: str, event_type: str = "purchase") -> DataFrame:
    return conform(ev.payload_category_summary(_events(spark, base), event_type),
                   "category string, event_count bigint, unique_users bigint, price_total double")


PAYLOAD_CATEGORY_SUMMARY_SQL = _EV + """
, j AS (SELECT user_id, event_data::JSON AS d FROM e
        WHERE event_type = 'purchase' AND json_valid(event_data) AND json_type(event_data::JSON) = 'OBJECT')
SELECT d->>'$.category' AS category, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       sum(CASE WHEN json_type(d, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (d->>'$.price')::DOUBLE END) AS price_total
FROM j WHERE json_type(d, '$.category') = 'VARCHAR' GROUP BY 1
"""


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    return conform(ev.user_activity(read_table(spark, base, "accounts"), _events(spark, base)),
                   "account_id bigint, first_name string, last_name string, email string, status string, "
                   "total_events bigint, type_counts map<string,bigint>, first_event_ts timestamp, last_event_ts timestamp")


USER_ACTIVITY_SQL = _EV + """
, t AS (SELECT user_id, count(*) AS n, min(event_ts) AS f, max(event_ts) AS l FROM e WHERE user_id IS NOT NULL GROUP BY 1),
  c AS (SELECT user_id, map_from_entries(list((event_type, n))) AS m
        FROM (SELECT user_id, event_type, count(*) AS n FROM e WHERE user_id IS NOT NULL AND event_type IS NOT NULL
              GROUP BY 1, 2) GROUP BY 1)
SELECT account_id, first_name, last_name, email, status, coalesce(t.n, 0) AS total_events,
       coalesce(c.m, MAP {}) AS type_counts, t.f AS first_event_ts, t.l AS last_event_ts
FROM accounts LEFT JOIN t ON t.user_id = accounts.account_id LEFT JOIN c ON c.user_id = accounts.account_id
"""


def users_by_country(spark: SparkSession, base: str, since: str = "2019-01-01") -> DataFrame:
    return conform(ev.users_by_country(read_table(spark, base, "accounts"), since),
                   "country string, users bigint, active_users bigint")


USERS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS users, count(*) FILTER (WHERE upper(trim(status)) = 'ACTIVE') AS active_users
FROM accounts WHERE registration_date >= DATE '2019-01-01' GROUP BY 1
"""


def top_active_users(spark: SparkSession, base: str, event_type: str = "view", start=None, end=None,
                     k: int = 10) -> DataFrame:
    return conform(ev.top_active_users(_events(spark, base), event_type, start, end, k),
                   "rank int, user_id bigint, event_count bigint, last_event_ts timestamp")


TOP_ACTIVE_USERS_SQL = _EV + """
SELECT row_number() OVER (ORDER BY n DESC, l DESC, user_id) AS rank, user_id, n AS event_count, l AS last_event_ts
FROM (SELECT user_id, count(*) AS n, max(event_ts) AS l FROM e WHERE event_type = 'view' AND user_id IS NOT NULL
      GROUP BY 1) ORDER BY n DESC, l DESC, user_id LIMIT 10
"""


def product_purchase_events(spark: SparkSession, base: str, product_id: int = 100001) -> DataFrame:
    return conform(ev.product_purchase_events(_events(spark, base), product_id),
                   "event_id string, user_id bigint, event_ts timestamp, event_data string")


PRODUCT_PURCHASE_EVENTS_SQL = _EV + """
SELECT event_id, user_id, event_ts, event_data FROM e
WHERE event_type = 'purchase' AND json_valid(event_data) AND json_type(event_data::JSON) = 'OBJECT'
  AND json_type(event_data::JSON, '$.product_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND (event_data::JSON->>'$.product_id')::DOUBLE = 100001
"""


def unprocessed_tagged_events(spark: SparkSession, base: str, tags=("promo", "vip")) -> DataFrame:
    return conform(ev.unprocessed_tagged_events(distinct_rows(_raw(spark, base), "user_events"), tags),
                   "event_id string, user_id bigint, event_ts timestamp, matched array<string>")


UNPROCESSED_TAGGED_EVENTS_SQL = """
SELECT event_id, user_id, event_ts, list_sort(list_distinct(list_filter(tags, lambda x: x IN ('promo', 'vip')))) AS matched
FROM (SELECT DISTINCT * FROM user_events)
WHERE processed = false AND len(list_filter(tags, lambda x: x IN ('promo', 'vip'))) > 0
"""


def geo_near(spark: SparkSession, base: str, lon: float = 0.0, lat: float = 0.0,
             max_m: float = 1_000_000.0) -> DataFrame:
    located = _raw(spark, base).where(F.col("location.longitude").isNotNull() & F.col("location.latitude").isNotNull())
    return conform(ev.geo_near(distinct_rows(located, "user_events"), lon, lat, max_m),
                   "event_id string, longitude double, latitude double, distance_m double")


GEO_NEAR_SQL = """
WITH d AS (SELECT event_id, location.longitude AS longitude, location.latitude AS latitude,
                  2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(location.latitude) / 2), 2)
                    + cos(0) * cos(radians(location.latitude)) * pow(sin(radians(location.longitude) / 2), 2)))) AS distance_m
           FROM (SELECT DISTINCT * FROM user_events) WHERE location.longitude IS NOT NULL AND location.latitude IS NOT NULL)
SELECT * FROM d WHERE distance_m <= 1000000 ORDER BY distance_m, event_id
"""


def validate_events(spark: SparkSession, base: str, valid_out: str | None = None,
                    quarantine_out: str | None = None) -> DataFrame:
    """Check every event row; with output paths, write valid rows and quarantined rows with their errors."""
    checked = ev.validate_events(_raw(spark, base))
    if valid_out:
        checked.where("valid").drop("errors", "valid").write.mode("overwrite").parquet(valid_out)
    if quarantine_out:
        checked.where("NOT valid").write.mode("overwrite").parquet(quarantine_out)
    return conform(checked, "event_id string, event_ts timestamp, errors array<string>, valid boolean")


VALIDATE_EVENTS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY event_id) AS n FROM user_events),
  r AS (SELECT event_id, event_ts, list_filter([
          CASE WHEN event_id IS NULL OR trim(event_id) = '' THEN 'missing_event_id' END,
          CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
          CASE WHEN event_type IS NULL THEN 'missing_event_type' END,
          CASE WHEN event_ts IS NULL THEN 'missing_event_ts' END,
          CASE WHEN event_type IS NOT NULL AND event_type NOT IN ('view', 'click', 'search', 'purchase', 'login',
               'logout', 'signup', 'cart_add', 'cart_remove', 'checkout') THEN 'invalid_event_type' END,
          CASE WHEN event_id IS NOT NULL AND n > 1 THEN 'duplicate_event_id' END], lambda x: x IS NOT NULL) AS errors FROM c)
SELECT event_id, event_ts, errors, len(errors) = 0 AS valid FROM r
"""


def event_retention_purge(spark: SparkSession, base: str, as_of: str = "2025-04-01 00:00:00", ttl_days: int = 90,
                          purge_unprocessed: bool = True, out: str | None = None) -> DataFrame:
    """Retention decision per distinct event; with ``out`` the kept table and the archive are written."""
    actions = ev.retention_actions(_raw(spark, base).distinct(), as_of, ttl_days, purge_unprocessed)
    if out:
        ev.apply_retention(actions, f"{out}/events", f"{out}/archive")
    return conform(actions, "event_id string, event_ts timestamp, processed boolean, action string")


EVENT_RETENTION_PURGE_SQL = """
SELECT event_id, event_ts, processed,
       CASE WHEN event_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY THEN 'EXPIRE'
            WHEN NOT coalesce(processed, false) THEN 'DELETE_UNPROCESSED' ELSE 'KEEP' END AS action
FROM (SELECT DISTINCT * FROM user_events)
"""


def web_event_rate_metrics(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.event_rate_metrics(_raw(spark, base)),
                   "window_start timestamp, window_end timestamp, event_type string, source string, event_count bigint, "
                   "unique_users bigint, unique_sessions bigint, events_per_second double, events_per_user double")


WEB_EVENT_RATE_METRICS_SQL = _EV + """
SELECT time_bucket(INTERVAL '1 minute', event_ts) AS window_start,
       time_bucket(INTERVAL '1 minute', event_ts) + INTERVAL '1 minute' AS window_end, event_type, source,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions,
       count(*) / 60.0 AS events_per_second,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) END AS events_per_user
FROM e GROUP BY 1, 2, 3, 4
"""


def web_session_metrics(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.session_metrics(_raw(spark, base)),
                   "window_start timestamp, window_end timestamp, user_id bigint, session_id string, event_count bigint, "
                   "distinct_types bigint, first_ts timestamp, last_ts timestamp, duration_minutes double")


WEB_SESSION_METRICS_SQL = _EV + """
, w AS (SELECT e.*, time_bucket(INTERVAL '1 minute', event_ts) - INTERVAL (k) MINUTE AS window_start
        FROM e, range(10) AS r(k))
SELECT window_start, window_start + INTERVAL '10 minutes' AS window_end, user_id, session_id, count(*) AS event_count,
       count(DISTINCT event_type) AS distinct_types, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) / 60.0 AS duration_minutes
FROM w GROUP BY 1, 3, 4
"""


def approx_window_users(spark: SparkSession, base: str) -> DataFrame:
    return conform(windows.approx_window_users(_raw(spark, base)),
                   "window_start timestamp, event_type string, event_count bigint, approx_users bigint")


def retention_output(spark: SparkSession) -> str:
    return job_dir(spark, "event_retention")


def user_type_behavior(spark: SparkSession, base: str) -> DataFrame:
    """How often each user does each type of event, at which mean price, and when last."""
    return conform(ev.user_type_behavior(_events(spark, base)),
                   "user_id bigint, event_type string, frequency bigint, avg_price double, last_activity timestamp")


USER_TYPE_BEHAVIOR_SQL = _EV + """
SELECT user_id, event_type, count(*) AS frequency,
       avg(CASE WHEN json_valid(event_data) AND json_type(event_data::JSON) = 'OBJECT'
                 AND json_type(event_data::JSON, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (event_data::JSON->>'$.price')::DOUBLE END) AS avg_price, max(event_ts) AS last_activity
FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def user_sessions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the events into parts of sessions and write the session store, one record per session.

    With ``folder`` the parts stay, and events that a later call finds change the records of their sessions.
    """
    folder = folder or job_dir(spark, "user_sessions", fresh=True)
    events = stream_table(spark, base, "user_events")
    stores.run_once(events, {f"{folder}/parts": ev.session_parts}, ["event_id"], "event_ts", f"{folder}/seen", f"{folder}/checkpoint")
    parts = stores.read_batches(spark, f"{folder}/parts", ev.session_parts(events).schema)
    sessions = stores.SnapshotStore(spark, f"{folder}/sessions")
    sessions.apply(lambda _: ev.user_sessions(parts))
    return conform(sessions.read(), "session_id string, user_id bigint, start_ts timestamp, end_ts timestamp, duration_seconds bigint, "
                                    "device_type string, event_count bigint")


USER_SESSIONS_SQL = """
SELECT session_id, arg_min(user_id, (event_ts, event_id)) FILTER (WHERE user_id IS NOT NULL) AS user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS duration_seconds,
       arg_min(device_type, (event_ts, event_id)) FILTER (WHERE device_type IS NOT NULL) AS device_type, count(*) AS event_count
FROM (SELECT DISTINCT ON (event_id) * FROM user_events) GROUP BY session_id HAVING count(user_id) > 0
"""


def daily_registrations(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return conform(ev.daily_registrations(read_table(spark, base, "accounts"), start, end),
                   "registration_date date, registrations bigint")


DAILY_REGISTRATIONS_SQL = """
SELECT registration_date, count(*) AS registrations FROM accounts GROUP BY 1 ORDER BY 1
"""
