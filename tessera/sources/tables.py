"""Load the platform's tables: one Parquet file (or folder) per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "accounts", "products", "purchases", "user_events", "payments", "topic_messages",
    "failed_messages", "trades", "market_orders", "book_snapshots", "follows", "fraud_detections",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Parquet pushes filters and prunes columns at the scan."""
    return spark.read.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names=TABLES) -> list[str]:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return list(names)


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one table as a stream of its files, each taken once, in the order in which they appear."""
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a single file as well as a folder of files.
    return reader.parquet(f"{table_path(base, name)[:-1]}[t]")
