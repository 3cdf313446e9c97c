"""What was published, or could have been, at any past moment.

Results change when late records arrive.  Both jobs ask which records were among the
first of their batch at what time (``first_n_periods``) and work on those alone:
``election_history`` keeps every version of each polling batch's tallies, and
``nightly_reports`` lists the printed lines that each day's records add or change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.operators import earliest_records, first_n_periods, order_block
from cohortstats.operators.records import RECORD_KEY
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from cohortstats.plans.arrivals import TYPED_AT
from cohortstats.plans.reports import program_lines
from cohortstats.session import tasks_for
from cohortstats.sources import read_table, write_lines


def with_receipt(records: DataFrame, receipts: DataFrame, typed_at: str, daily: bool = False, tasks: int | None = None) -> DataFrame:
    """Distinct records with ``received_at``: their first receipt, or their typing where none is logged.

    Records and receipts are shuffled together, once, by ``block``: the ``order_block`` of their
    number.  They stay partitioned by it for ``first_n_periods``.  With ``daily`` times are cut
    to dates first, which take much less room.  ``tasks`` is the number of tasks that the rows
    are sorted in, without it the session's.
    """
    logged = receipts.select(*RECORD_KEY, F.col("received_at").alias("_logged")).dropna(subset=list(RECORD_KEY))
    rows = records.withColumn("_stored", F.lit(True)).unionByName(logged, allowMissingColumns=True)
    if daily:
        rows = rows.withColumns({c: F.to_date(c) for c in (typed_at, "_logged")})
    rows = rows.withColumn("block", order_block("seq")).repartition(*([tasks] if tasks else []), "batch_id", "block")

    # Stored rows come before receipts, those without a time last.
    rows = rows.withColumn("_typed", F.when(F.col("_stored"), F.struct(F.isnull(typed_at), typed_at)))
    key = [*RECORD_KEY, "block"]
    of_record = Window.partitionBy(*key).orderBy(F.col("_typed").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = earliest_records(rows.withColumn("_first", F.min("_logged").over(of_record)), "_typed", key).where("_stored")
    return found.withColumn("received_at", F.coalesce("_first", typed_at)).drop("_stored", "_logged", "_typed", "_first")


def tally_versions(ballots: DataFrame, n: int = ballot_plan.BALLOT_QUOTA, block: str | None = None) -> DataFrame:
    """Every version of each batch's tallies over its first ``n`` valid attempts, with the period in which it held.

    ``ballots`` has one row per attempt, with ``received_at``; ``block`` is as in ``first_n_periods``.
    """
    names = ballot_plan.TALLY_NAMES
    periods = first_n_periods(ballots.where(ballot_plan.valid()), n, "received_at", ["code"], block=block)
    comes = F.struct(F.col("known_from").alias("valid_from"), "code", F.lit(1).alias("n"))
    goes = F.struct(F.col("known_until").alias("valid_from"), "code", F.lit(-1).alias("n"))
    steps = periods.select("batch_id", F.inline(F.when(F.col("known_until").isNull(), F.array(comes)).otherwise(F.array(comes, goes))))
    changes = steps.groupBy("batch_id", "valid_from").agg(*[F.coalesce(F.sum(F.when(F.col("code") == c, F.col("n"))), F.lit(0)).alias(name) for c, name in ballot_plan.VOTE_COLUMNS.items()])

    in_time = Window.partitionBy("batch_id").orderBy("valid_from")
    tallies = changes.select("batch_id", "valid_from", *[F.sum(c).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in names])
    full = tallies.where(sum((F.col(c) for c in names), F.lit(0)) == n)
    now = F.struct(*names)
    new = full.withColumn("_before", F.lag(now).over(in_time)).where(~F.col("_before").eqNullSafe(now))
    return new.select("batch_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *names)


def daily_firsts(records: DataFrame, n: int, columns: Sequence[str], block: str | None = None, tasks: int | None = None) -> DataFrame:
    """The first ``n`` records of each batch as they stood at the end of every ``day`` that changed them.

    All days of a batch stay in the task that found its first records, so reports by day
    and batch need no other shuffle.
    """
    dated = records.withColumn("day", F.to_date("received_at"))
    periods = first_n_periods(dated, n, "day", columns, block=block, tasks=tasks)
    batch = Window.partitionBy("batch_id")
    days = F.array_union(F.collect_set("known_from").over(batch), F.collect_set("known_until").over(batch))
    there = F.filter("days", lambda day: (F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))
    return periods.where(F.col("batch_id").isNotNull()).withColumn("days", days).select(F.explode(there).alias("day"), "batch_id", "seq", *columns)


def daily_lines(people: DataFrame, grades: DataFrame, ballots: DataFrame, block: str | None = None, tasks: int | None = None) -> DataFrame:
    """Per day, the printed result lines that are new or differ from the edition of the day before.

    The tables have one row per record, with ``received_at``; ``block`` and ``tasks`` are as in ``first_n_periods``.
    """
    lines = program_lines(
        daily_firsts(people, people_plan.PEOPLE_QUOTA, ["age", "height_cm", "weight_kg"], block, tasks),
        daily_firsts(grades, grade_plan.GRADES_QUOTA, ["grade1", "grade2"], block, tasks),
        daily_firsts(ballots.where(ballot_plan.valid()), ballot_plan.BALLOT_QUOTA, ["code"], block, tasks),
        by=["day", "batch_id"],
        near=["batch_id"],
    ).select("day", "program", "batch_id", "line_no", "line")
    before = F.lag("line").over(Window.partitionBy("program", "batch_id", "line_no").orderBy("day"))
    return lines.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("line"))).drop("_before")


# ---------------------------------------------------------------- jobs


def _received(spark: SparkSession, root: str, source: str, daily: bool = True, tasks: int | None = None) -> DataFrame:
    return with_receipt(read_table(spark, root, source), read_table(spark, root, f"{source}_receipts"), TYPED_AT[source], daily, tasks)


def election_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each polling batch's result, with the period in which it was the known one."""
    return tally_versions(_received(spark, root, "ballots", daily=False), block="block")


def nightly_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per day, every printed result line that the records received on it add or change."""
    tasks = tasks_for(*[read_table(spark, root, name) for s in TYPED_AT for name in (s, f"{s}_receipts")])
    return daily_lines(*[_received(spark, root, s, tasks=tasks) for s in TYPED_AT], block="block", tasks=tasks)


def day_lines(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The part of ``nightly_reports`` for one ``day`` (such as ``2026-03-05``), from the batches that received records on it."""
    tables = []
    for source in TYPED_AT:
        records = _received(spark, root, source)
        touched = records.where(F.to_date("received_at") == F.lit(day).cast("date")).select("batch_id").distinct()
        tables.append(records.join(touched, "batch_id", "left_semi"))
    return daily_lines(*tables, block="block").where(F.col("day") == F.lit(day).cast("date"))


def publish_day(spark: SparkSession, root: str, path: str, day: str) -> None:
    """Write the new and changed lines of one ``day`` as text, in a folder of its own by program.

    Other days' folders stay as they are; publishing a day again replaces its own.
    """
    write_lines(day_lines(spark, root, day).drop("day"), f"{path.rstrip('/')}/day={day}", partition_by=["program"])
