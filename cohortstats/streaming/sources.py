"""Streaming sources: the intake tables read as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortstats.sources.tables import table_path


def stream_files(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of the Parquet files in ``folder`` whose names match ``glob``.

    Each new file is read once; with ``max_files_per_trigger`` a backlog is
    taken in micro-batches of that many files, which bounds the size of one
    micro-batch on a large backlog.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of the folder ``root`` as a stream.

    ``<name>.parquet`` may be one file or a folder of part files; part files added
    to the folder, and new files or folders ``<name>-*.parquet`` in ``root``, are
    picked up as they arrive.  Other tables whose names begin alike, such as
    ``<name>_receipts``, are not read.  The schema is taken from the table.
    """
    schema = spark.read.parquet(table_path(root, name)).schema
    return stream_files(spark, f"{root.rstrip('/')}/{{{name},{name}-*}}.parquet", schema, max_files_per_trigger=max_files_per_trigger)
