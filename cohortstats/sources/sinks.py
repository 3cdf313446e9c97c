"""Writing results.

All writers go through Spark's committers, so a failed or retried job leaves
no partial output, and every writer takes its destination as an argument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_split(df: DataFrame, ok: Column, accepted_path: str, rejected_path: str) -> None:
    """Write rows where ``ok`` holds to one table and the rest to a quarantine table.

    ``ok`` must be NULL-safe.  The input is read once per side; Parquet column
    pruning and filter pushdown keep each side's scan narrow.
    """
    write_table(df.where(ok), accepted_path)
    write_table(df.where(~ok), rejected_path)


def write_lines(
    df: DataFrame,
    path: str,
    key: Sequence[str] = ("batch_id", "line_no"),
    partition_by: Sequence[str] = (),
    line: str = "line",
) -> None:
    """Write report lines as text, each line prefixed by its key, tab separated.

    Part files have no common order, so every line carries its own key
    (``batch_id<TAB>line_no<TAB>line``) and a reader can put it back in order.
    """
    keyed = df.select(*partition_by, F.concat_ws("\t", *[F.col(k).cast("string") for k in key], F.col(line)).alias("value"))
    writer = keyed.write.mode("overwrite").option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_lines(spark, path: str, key: Sequence[str] = ("batch_id", "line_no")) -> DataFrame:
    """Read lines written by ``write_lines`` back into ``(key..., line)`` rows."""
    raw = spark.read.text(path)
    n = len(key)
    parts = F.split(F.col("value"), "\t", n + 1)
    cols = [parts.getItem(i).cast("long" if i == 0 else "int").alias(k) for i, k in enumerate(key)]
    extra = [c for c in raw.columns if c != "value"]
    return raw.select(*extra, *cols, parts.getItem(n).alias("line"))


def append_new_records(df: DataFrame, path: str, key: Sequence[str] = ("batch_id", "seq")) -> None:
    """Add the records of ``df`` whose key is not yet in the table at ``path``.

    Repeats inside ``df`` count once, and a rerun over the same or overlapping
    arrivals adds nothing twice.  The table is created on the first call.  The
    existing keys are read with column pruning only, and the anti join shuffles
    on the full key, so no single batch lands in one task.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(key))
    try:
        existing = spark.read.parquet(path).select(*key)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        fresh = fresh.join(existing, list(key), "left_anti")
    fresh.write.mode("append").parquet(path)
