"""Column expressions shared by the jobs.

Everything here builds native Catalyst expressions, so the work stays inside
whole-stage code generation and no row ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c) -> Column:
    """Trim and lower-case a text column (null stays null)."""
    return F.lower(F.trim(col(c)))


def norm_upper(c) -> Column:
    """Trim and upper-case a text column (null stays null)."""
    return F.upper(F.trim(col(c)))


def blank(c) -> Column:
    """True when a text value is null or only whitespace."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def dec(c, precision: int, scale: int) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def round_to(c, scale: int, precision: int) -> Column:
    """Round half up to ``scale`` places and fix the decimal type."""
    return F.round(col(c), scale).cast(f"decimal({precision},{scale})")


def money_text(c) -> Column:
    """'$' then the value at 2 places, no separators, sign after the '$'."""
    return F.concat(F.lit("$"), F.round(col(c).cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string"))


def age_group(age) -> Column:
    a = col(age)
    return (F.when(a.isNull(), None)
            .when(a < 25, "Young").when(a < 40, "Adult").when(a < 60, "Middle-aged")
            .otherwise("Senior"))


def season(ts) -> Column:
    m = F.month(col(ts))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Fall"))


def time_of_day(hour) -> Column:
    h = col(hour)
    return (F.when(h.between(6, 11), "MORNING").when(h.between(12, 17), "AFTERNOON")
            .when(h.between(18, 21), "EVENING").otherwise("NIGHT"))


def calendar_features(df: DataFrame, ts: str) -> DataFrame:
    """Add UTC hour, day of week (Sunday = 1), weekend flag and time of day."""
    return (df.withColumn("hour", F.hour(ts))
            .withColumn("day_of_week", F.dayofweek(ts))
            .withColumn("is_weekend", F.dayofweek(ts).isin(1, 7))
            .withColumn("time_of_day", time_of_day("hour")))


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dl = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def epoch_window(ts, seconds: int, kind: str = "start") -> Column:
    """Start (or end) of the epoch-aligned tumbling window holding ``ts``."""
    micros = F.unix_micros(col(ts))
    size = seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(size))
    return F.timestamp_micros(start + (size if kind == "end" else 0))


# --- JSON payloads -----------------------------------------------------------

_NUMERIC_VARIANT = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_object(text) -> Column:
    """Parse text as a variant when it is a JSON object, else null."""
    v = F.try_parse_json(col(text))
    trimmed = F.trim(col(text))
    is_obj = (F.schema_of_variant(v).startswith("OBJECT")
              & trimmed.startswith("{") & trimmed.endswith("}"))
    return F.when(is_obj, v)


def variant_kind(v, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. STRING, BIGINT, DECIMAL(3,1), VOID)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_is_number(v, path: str) -> Column:
    kind = variant_kind(v, path)
    return kind.isin(*_NUMERIC_VARIANT) | kind.startswith("DECIMAL")


def json_number(v, path: str, to: str = "double") -> Column:
    """Value at ``path`` when it is a JSON number, else null."""
    return F.when(json_is_number(v, path), F.try_variant_get(v, path, to))


def json_text(v, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else null."""
    return F.when(variant_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_scalar_text(v, path: str) -> Column:
    """Any scalar at ``path`` rendered as text (numbers and quoted numbers alike)."""
    return F.try_variant_get(v, path, "string")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


# --- schema conformance ------------------------------------------------------

def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns named in a DDL string, in order, cast to their types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def type_of(ddl_type: str) -> DataType:
    return StructType.fromDDL(f"x {ddl_type}").fields[0].dataType
