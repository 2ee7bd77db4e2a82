"""Stores that count every record once, however late it comes and however often a batch is repeated.

Watermarks bound a stream's memory by dropping late rows. Here the memory is a table: the keys seen so far,
laid out by day, of which a batch reads only the days it touches. Whatever a batch writes lies in partitions
of its own number, so a batch repeated after a stop replaces its rows. A store belongs to one checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

SEEN_DDL = "_key string, _day date, _batch bigint"
LOG_DDL = "version bigint, folder string, batch string"

Transform = Callable[[DataFrame], DataFrame]


def write_batch(rows: DataFrame, batch_id: int, path: str, folders: Sequence[str] = ()) -> None:
    """Write the rows of one batch; a repeated batch replaces what it wrote."""
    (rows.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "_batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that batches have written to ``path``, none if there was no batch yet."""
    stored = StructType([*schema.fields]).add("_batch", LongType())
    spark.createDataFrame([], stored).write.mode("ignore").partitionBy("_batch").parquet(path)
    return spark.read.schema(stored).parquet(path).drop("_batch")


def unseen(batch: DataFrame, batch_id: int, key: Sequence[str], ts: str, seen: str) -> DataFrame:
    """The rows whose ``key`` no earlier batch had, one for each key, with ``_key`` and ``_day`` for ``remember``.

    Copies of a record carry the same time ``ts``, which names the day to look in; rows without a time share one.
    """
    spark = batch.sparkSession
    named = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    dated = batch.withColumn("_key", F.sha2(named, 256)).withColumn("_day", F.coalesce(F.to_date(ts), F.lit("1970-01-01").cast("date")))
    days = [row["_day"] for row in dated.select("_day").distinct().collect()]
    spark.createDataFrame([], SEEN_DDL).write.mode("ignore").partitionBy("_day", "_batch").parquet(seen)
    known = spark.read.schema(SEEN_DDL).parquet(seen).where(F.col("_day").isin(days) & (F.col("_batch") != batch_id))
    return dated.dropDuplicates(["_key"]).join(known.select("_key"), "_key", "left_anti")


def remember(fresh: DataFrame, batch_id: int, seen: str) -> None:
    """Add the keys of ``unseen`` rows to ``seen``, once everything else of their batch is written."""
    write_batch(fresh.select("_key", "_day").hint("rebalance", "_day"), batch_id, seen, ["_day"])


def run_once(stream: DataFrame, outputs: dict[str, Transform], key: Sequence[str], ts: str, seen: str, checkpoint: str,
             folders: Sequence[str] = ()) -> None:
    """Write each record of ``stream`` to every output once: ``outputs`` maps a path to what it gets of each batch.

    One pass over the stream serves all outputs. An output that has columns named in ``folders`` gets a folder for
    each of their values. Runs until all available records are taken; the next run goes on from ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch_id, key, ts, seen).persist()
        for path, transform in outputs.items():
            rows = transform(fresh.drop("_key", "_day"))
            write_batch(rows, batch_id, path, [c for c in folders if c in rows.columns])
        remember(fresh, batch_id, seen)
        fresh.unpersist()

    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())


class SnapshotStore:
    """A table kept as whole snapshots, with a log of the batches applied to it.

    A log row names a snapshot's folder and the batch that led to it. Adding this row is the single step that makes both
    count: after a stop before it, the earlier snapshot holds and the batch can be applied again. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, first: DataFrame | None = None):
        """Open the store at ``path``; with ``first``, a new store starts from these rows."""
        self.spark, self.path = spark, path
        spark.createDataFrame([], LOG_DDL).write.mode("ignore").parquet(f"{path}/log")
        if first is not None and self._latest() is None:
            self._commit(first, None)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG_DDL).parquet(f"{self.path}/log")

    def _latest(self):
        return self._log().orderBy(F.desc("version")).first()

    def _commit(self, rows: DataFrame, batch: str | None) -> None:
        last, folder = self._latest(), f"snapshot-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        entry = [(last["version"] + 1 if last else 0, folder, batch)]
        self.spark.createDataFrame(entry, LOG_DDL).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self) -> DataFrame | None:
        """The table as of the last commit; none before the first."""
        last = self._latest()
        return last and self.spark.read.parquet(f"{self.path}/{last['folder']}")

    def apply(self, change: Transform, batch: str | None = None) -> bool:
        """Replace the table by ``change`` of it. A named batch counts once: false says that it was applied before."""
        if batch is not None and not self._log().where(F.col("batch") == batch).isEmpty():
            return False
        self._commit(change(self.read()), batch)
        return True
