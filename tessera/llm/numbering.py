"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def number_rows(rows: DataFrame, group: str, output: str) -> DataFrame:
    """``rows``, checkpointed, with a number from 0 for each row within its ``group``.

    Rows are numbered within their partition first; the counts of the partitions before give each
    one its start. A group that holds most rows is so spread over as many tasks as it has partitions.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = (rows.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    return (rows.withColumn("_within", within).join(starts, [group, "_part"])
            .withColumn(output, F.col("_start") + F.col("_within")).drop("_part", "_row", "_within", "_start"))
