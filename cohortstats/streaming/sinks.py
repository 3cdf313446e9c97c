"""Streaming sinks written from ``foreachBatch``.

Every micro-batch is written to its own folder ``<path>/epoch=<id>`` with
overwrite, so a micro-batch that is replayed after a failure replaces its own
earlier output instead of adding to it: the sinks stay exactly-once without a
transactional table format.

* Append sinks hold rows that never change; reading them is a plain read.
* Upsert sinks hold the changed rows of each micro-batch, and every
  ``WHOLE_EVERY`` epochs the whole table.  The current table is the row of each
  key from its latest epoch since then, so reading it costs the same however
  many micro-batches there were.  An epoch counts once it is written to the end,
  so a reader never sees part of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"
WHOLE_EVERY = 20


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its epoch folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={int(epoch_id)}")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an append sink."""
    return spark.read.parquet(path).drop(EPOCH)


def write_upserts(df: DataFrame, path: str, epoch_id: int, key: Sequence[str]) -> None:
    """Write one micro-batch's changed rows, or the whole table where its turn has come."""
    if epoch_id and epoch_id % WHOLE_EVERY == 0:
        earlier = _since_whole(df.sparkSession, path, epoch_id)
        if earlier is not None:
            df = _latest(earlier.unionByName(df.withColumn(EPOCH, F.lit(epoch_id))), key)
    write_epoch(df, path, epoch_id)


def read_upserts(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The current table of an upsert sink."""
    rows = _since_whole(spark, path)
    return _latest(spark.read.parquet(path) if rows is None else rows, key)


def upserts_before(spark: SparkSession, path: str, key: Sequence[str], epoch_id: int) -> DataFrame | None:
    """The table of an upsert sink as it was before an epoch, or None if that is the first."""
    rows = _since_whole(spark, path, epoch_id)
    return None if rows is None else _latest(rows, key)


def _finished_epochs(spark: SparkSession, path: str) -> list[int]:
    """The epochs in whose folder Spark has left the mark of a finished write."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{EPOCH}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]


def _since_whole(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of the last whole table and of all finished epochs since, with their epoch."""
    epochs = [e for e in _finished_epochs(spark, path) if before is None or e < before]
    if not epochs:
        return None
    last = max(epochs)
    path = path.rstrip("/")
    folders = [f"{path}/{EPOCH}={e}" for e in sorted(epochs) if e >= last - last % WHOLE_EVERY]
    return spark.read.option("basePath", path).parquet(*folders)


def _latest(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest epoch."""
    key = list(key)
    values = [c for c in raw.columns if c not in key and c != EPOCH]
    latest = raw.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
