"""Reading the intake tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reading is lazy:
Catalyst prunes the columns a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
