"""Session helpers shared by jobs that write intermediate or sink data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that a task sorts or groups at a time where the size of its tables is known.
ROWS_PER_TASK = 1 << 18


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and job output.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (or
    the one set with ``SparkContext.setCheckpointDir``).  Only a session with
    a ``local`` master, where driver and executors share one machine, gets a
    fresh temporary folder when none is set; on a cluster the setting is
    required, because other executors could not see a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where an explicit count is needed."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def tasks_for(*tables: DataFrame) -> int:
    """Shuffle partitions that hold about ``ROWS_PER_TASK`` rows each of the largest of ``tables``.

    It is never fewer than the session's own number.  Counting a stored table reads
    only the row counts in its files.
    """
    rows = max(table.count() for table in tables)
    return max(shuffle_partitions(tables[0].sparkSession), -(-rows // ROWS_PER_TASK))
