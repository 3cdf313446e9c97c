"""Audit of the entry numbers: which numbers of a batch no stored record carries, and
which of these the server had received.

The records of a batch are numbered from 1.  Numbers are first joined into runs within blocks,
where they are shuffled once.  Every run is then placed by how many stored runs of its batch
come before it: the lost numbers of one gap share that count, and so do the records at its
two ends.  Grouping by it finds every gap without a window over the batch, so a batch of any
size is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.operators import earliest_records, order_block, running_count
from cohortstats.operators.records import RECORD_KEY
from cohortstats.plans.arrivals import TYPED_AT
from cohortstats.session import tasks_for
from cohortstats.sources import read_table

# Numbers of a batch that are joined into runs together; they bound what one batch adds to a task.
BLOCK_WIDTH = 1024


def missing_runs(records: DataFrame, receipts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every unbroken run of missing numbers: its ends, its length and how many of them are in ``receipts``.

    Numbers beyond the largest stored one of the batch do not count as missing.  ``tasks`` is
    the number of tasks that the numbers are sorted in, without it the session's.
    """
    # True for stored numbers and NULL for lost ones, which have receipts only.
    stored, seq = F.col("_stored"), F.col("seq")
    keys = records.select(*RECORD_KEY, F.lit(True).alias("_stored")).unionByName(receipts.select(*RECORD_KEY, F.lit(None).cast("boolean").alias("_stored")))
    keys = keys.where(seq >= 1).withColumn("block", order_block("seq", BLOCK_WIDTH))
    keys = keys.repartition(*([tasks] if tasks else []), "batch_id", "block")
    keys = earliest_records(keys, "_stored", ["batch_id", "block", "seq"])

    # Numbers of a block without a gap between them are equally far from their place, so they become one row.
    before = F.count_if(stored).over(Window.partitionBy("batch_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    run = F.when(stored, seq - before).otherwise(before)
    runs = keys.withColumn("_run", run).groupBy("batch_id", "_stored", "block", "_run").agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"), F.count(F.lit(1)).alias("_n"))
    # A struct is never NULL, even for a NULL batch.  So no use of the runs filters the numbers, and Spark shuffles them once for all.
    runs = runs.select(F.struct("batch_id").alias("_batch"), "_stored", "_first", "_last", "_n")
    placed = running_count(runs, "_gap", order="_first", by=["_batch"], pred=stored, distinct=False)

    def part(gap: Column, left: Column | None = None, right: Column | None = None, logged: Column | None = None) -> Column:
        none = F.lit(None).cast("long")
        ends = [(none if c is None else c).alias(name) for name, c in (("left", left), ("right", right))]
        return F.struct(gap.alias("gap"), *ends, (F.lit(0).cast("long") if logged is None else logged).alias("logged"))

    # Stored numbers end the gap before them and begin the next one.
    gap = F.col("_gap")
    parts = F.when(stored, F.array(part(gap, right=F.col("_first")), part(gap + 1, left=F.col("_last")))).otherwise(F.array(part(gap, logged=F.col("_n"))))
    parts = placed.select("_batch.batch_id", F.inline(parts))
    gaps = parts.groupBy("batch_id", "gap").agg(F.coalesce(F.max("left"), F.lit(0)).alias("left"), F.max("right").alias("right"), F.sum("logged").alias("n_logged"))
    first, last = F.col("left") + 1, F.col("right") - 1
    return gaps.where(last >= first).select("batch_id", first.alias("first_seq"), last.alias("last_seq"), (last - first + 1).alias("n_missing"), "n_logged")


def missing_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per intake table, every run of entry numbers without a stored record, with those that were received and lost."""
    runs = []
    for source in TYPED_AT:
        records, receipts = read_table(spark, root, source), read_table(spark, root, f"{source}_receipts")
        tasks = tasks_for(records.select(*RECORD_KEY).unionByName(receipts.select(*RECORD_KEY)))
        runs.append(missing_runs(records, receipts, tasks).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, runs)
