"""When records reached the server: late deliveries, gaps between the tables and
their delivery logs, and what late records change in the published results.

Every intake table has a log of received deliveries (``<table>_receipts``).  A
record is one distinct ``(batch_id, seq)``; it is received when the log first
notes it, and it is late when that is an hour or more after it was typed.

Tables and logs meet in one grouping on the whole record key, which combines
map-side and spreads a batch of any size over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.operators import earliest_records, first_n
from cohortstats.operators.records import RECORD_KEY
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans.reports import program_lines
from cohortstats.session import tasks_for
from cohortstats.sources import read_table, write_table

# Intake tables and the column that tells when a record was typed.
TYPED_AT = {"people": "entered_at", "grades": "entered_at", "ballots": "cast_at"}

# A record received this long after it was typed, or longer, is late.
LATE_AFTER = "INTERVAL '1' HOUR"


def deliveries(records: DataFrame, receipts: DataFrame, typed_at: str, tasks: int | None = None) -> DataFrame:
    """One row per record key of either side, with ``typed_at`` and ``received_at``.

    ``typed_at`` is NULL for a record that was logged but never stored, and
    ``received_at`` for one that was stored but never logged.  ``tasks`` is the number of
    tasks that group the rows, without it the session's.
    """
    none = F.lit(None).cast("timestamp_ntz")
    stored = records.select(*RECORD_KEY, F.col(typed_at).alias("typed_at"), none.alias("received_at"))
    logged = receipts.select(*RECORD_KEY, none.alias("typed_at"), "received_at")
    rows = stored.unionByName(logged)
    if tasks:
        # Few rows share a key within a file, so grouping before the shuffle would only take memory.
        rows = rows.repartition(tasks, *RECORD_KEY)
    return rows.groupBy(*RECORD_KEY).agg(
        F.min("typed_at").alias("typed_at"), F.min("received_at").alias("received_at")
    )


def is_late() -> Column:
    """True for a stored record whose first receipt came late; never NULL."""
    return F.coalesce(F.expr(f"received_at - typed_at >= {LATE_AFTER}"), F.lit(False))


def late_per_batch(found: DataFrame) -> DataFrame:
    """Batches with late records: all records, late ones, the longest delay and the last late receipt."""
    delay = F.expr("CAST(CAST(received_at - typed_at AS INTERVAL SECOND) AS BIGINT)")
    per_batch = found.where(F.col("typed_at").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(is_late()).alias("n_late"),
        F.max(F.when(is_late(), delay)).alias("max_delay_s"),
        F.max(F.when(is_late(), F.col("received_at"))).alias("last_received_at"),
    )
    return per_batch.where(F.col("n_late") > 0)


def gaps_per_batch(found: DataFrame) -> DataFrame:
    """Batches whose table and log disagree: stored records, lost ones and unlogged ones."""
    stored, logged = F.col("typed_at").isNotNull(), F.col("received_at").isNotNull()
    per_batch = found.groupBy("batch_id").agg(
        F.count_if(stored).alias("n_stored"),
        F.count_if(~stored).alias("n_lost"),
        F.count_if(~logged).alias("n_unlogged"),
    )
    return per_batch.where((F.col("n_lost") > 0) | (F.col("n_unlogged") > 0))


def without_late(records: DataFrame, receipts: DataFrame, typed_at: str, tasks: int | None = None) -> DataFrame:
    """The rows of ``records`` that a report published on time would have seen."""
    late = deliveries(records, receipts, typed_at, tasks).where(is_late()).select(*RECORD_KEY)
    if tasks:
        records = records.repartition(tasks, *RECORD_KEY)
    return records.join(late, list(RECORD_KEY), "left_anti")


def reporting_hours(ballots: DataFrame, receipts: DataFrame, n: int = ballot_plan.BALLOT_QUOTA) -> DataFrame:
    """Hour by hour, the polling batches that reported and the votes counted so far.

    A batch reports when the last of its first ``n`` valid ballots is received.
    The running totals go over one row per clock hour, so that window grows with
    the length of the election and not with its ballots.
    """
    tallies = ballot_plan.tally_columns()
    names = ballot_plan.TALLY_NAMES
    first = earliest_records(receipts, "received_at").select(*RECORD_KEY, "received_at")
    counted = first_n(ballots, n, valid=ballot_plan.valid()).join(first, list(RECORD_KEY), "left")
    reports = counted.groupBy("batch_id").agg(
        tallies["_rows"].alias("_rows"),
        F.max(F.coalesce("received_at", "cast_at")).alias("done_at"),
        *[tallies[c].alias(c) for c in names],
    )
    hour = F.expr("done_at - make_dt_interval(0, 0, minute(done_at), extract(SECOND FROM done_at))")
    complete = reports.where(F.col("_rows") == F.lit(n)).withColumn("hour", hour)
    # Batches that never report stay in, under a NULL hour, for the share reported.
    every = ballots.select("batch_id").distinct().join(complete, "batch_id", "left")
    hours = every.groupBy("hour").agg(F.count(F.lit(1)).alias("n_new"), *[F.sum(c).alias(c) for c in names])

    so_far = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return hours.select(
        "hour",
        "n_new",
        F.sum("n_new").over(so_far).alias("n_reported"),
        (F.sum("n_new").over(so_far) / F.sum("n_new").over(whole) * F.lit(100)).alias("pct_reported"),
        *[F.sum(c).over(so_far).alias(c) for c in names],
    ).where(F.col("hour").isNotNull())


# ---------------------------------------------------------------- jobs


def _found(spark: SparkSession, root: str, source: str) -> DataFrame:
    records, receipts = read_table(spark, root, source), read_table(spark, root, f"{source}_receipts")
    return deliveries(records, receipts, TYPED_AT[source], tasks_for(records, receipts))


def _per_source(parts: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "*") for name, df in parts.items()])


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per table and batch, the records received an hour or more after they were typed."""
    return _per_source({s: late_per_batch(_found(spark, root, s)) for s in TYPED_AT})


def intake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per table and batch, records logged but never stored, and records stored but never logged."""
    return _per_source({s: gaps_per_batch(_found(spark, root, s)) for s in TYPED_AT})


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every printed line that late records change or first make possible."""
    tables = {s: read_table(spark, root, s) for s in TYPED_AT}
    logs = {s: read_table(spark, root, f"{s}_receipts") for s in TYPED_AT}
    tasks = tasks_for(*tables.values(), *logs.values())
    on_time = {s: without_late(df, logs[s], TYPED_AT[s], tasks) for s, df in tables.items()}
    key = ["program", "batch_id", "line_no"]
    # A batch has about as many lines as records.
    before = program_lines(**on_time, tasks=tasks).withColumnRenamed("line", "line_on_time").repartition(tasks, *key)
    after = program_lines(**tables, tasks=tasks).withColumnRenamed("line", "line_final").repartition(tasks, *key)
    changed = after.join(before, key, "left").where(~F.col("line_on_time").eqNullSafe(F.col("line_final")))
    return changed.select(*key, "line_on_time", "line_final")


def election_night(spark: SparkSession, root: str) -> DataFrame:
    """Hour by hour, how the election result built up as polling batches reported."""
    return reporting_hours(read_table(spark, root, "ballots"), read_table(spark, root, "ballots_receipts"))


def publish_late_records(spark: SparkSession, root: str, path: str) -> None:
    """Write the late records themselves with their typed and received times."""
    late = {s: _found(spark, root, s).where(is_late()) for s in TYPED_AT}
    write_table(_per_source(late), path)


def publish_intake_gaps(spark: SparkSession, root: str, path: str) -> None:
    """Write every lost and unlogged record, with ``problem`` saying which of the two it is."""
    problem = F.when(F.col("typed_at").isNull(), "lost").when(F.col("received_at").isNull(), "unlogged")
    gaps = {s: _found(spark, root, s).select(*RECORD_KEY, problem.alias("problem")) for s in TYPED_AT}
    write_table(_per_source(gaps).where(F.col("problem").isNotNull()), path)
