"""Structured Streaming jobs over the intake tables.

Each job has two forms:

* ``start_<job>(stream, sink..., checkpoint, ...)`` builds the streaming query on
  any streaming DataFrame with the table's columns and starts it.  Pass
  ``available_now=False`` and a ``processing_time`` to keep it running.
* ``<job>(spark, root)`` runs it over what has arrived in ``root`` (trigger
  ``availableNow``) into a fresh folder under the cluster's shared folder, waits
  for it to finish and returns the sink's current table.

Repeated deliveries are removed with streaming ``dropDuplicates`` on the record
key.  The state keeps every key seen (no watermark), so a repeat is dropped and
a late row still counts however late it comes.  On a large cluster use the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
the executors' local disks with changelog checkpoints to the shared folder.

Restarting a job with the same checkpoint folder resumes it: the file source
remembers which files it has read, the state store restores the running state,
and every sink writes one folder per micro-batch, so a replayed micro-batch
replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortstats.functions import band, is_valid_code
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from cohortstats.plans import uploads as upload_plan
from cohortstats.plans.arrivals import TYPED_AT
from cohortstats.session import new_run_dir
from cohortstats.streaming.overdue import read_alerts, start_overdue
from cohortstats.streaming.quota import changed_firsts
from cohortstats.streaming.sinks import read_appended, read_upserts, upserts_before, write_epoch, write_upserts
from cohortstats.streaming.sources import stream_table

RECORD_KEY = ["batch_id", "seq"]


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


def _start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    name: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(handle), available_now, processing_time).start()


def _start_upsert(stream: DataFrame, sink: str, checkpoint: str, name: str, **trigger) -> StreamingQuery:
    return _start_batches(stream, lambda mb, epoch: write_upserts(mb, sink, epoch, ["batch_id"]), checkpoint, "update", name, **trigger)


def _distinct(stream: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Rows with repeated keys removed; every key stays in state, so a late row always counts."""
    return stream.dropDuplicates(list(key))


# ---------------------------------------------------------------- stateless and running jobs


def classify_stream(grades: DataFrame) -> DataFrame:
    """Each distinct student record's mean and band."""
    g = grade_plan.with_mean(_distinct(grades))
    return g.select("batch_id", "seq", "mean", band(F.col("mean")).alias("band"))


def start_classify(
    grades: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time=None,
):
    """Append each record's mean and band to the Parquet table ``sink`` (exactly once)."""
    writer = (
        classify_stream(grades)
        .writeStream.queryName("stream_classify")
        .format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def summary_stream(people: DataFrame) -> DataFrame:
    """Per batch, the population measures over every distinct record so far."""
    cols = people_plan.measure_columns()
    names = ["n_records", "n_over_50", "mean_height_10_20", "pct_under_40kg"]
    records = _distinct(people)
    return records.groupBy("batch_id").agg(*[cols[n].alias(n) for n in names])


def start_summary(
    people: DataFrame, sink: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Keep the upsert sink ``sink`` holding each batch's current measures."""
    return _start_upsert(summary_stream(people), sink, checkpoint, "stream_summary", **trigger)


def election_running_stream(ballots: DataFrame) -> DataFrame:
    """Per batch, the full tally of every distinct attempt so far, with shares."""
    cols = ballot_plan.tally_columns()
    names = [*ballot_plan.TALLY_NAMES, "n_invalid"]
    attempts = _distinct(ballots)
    counts = attempts.groupBy("batch_id").agg(*[cols[n].alias(n) for n in names])
    return ballot_plan.with_shares(counts).select("batch_id", *ballot_plan.FULL_NAMES)


def start_election_running(
    ballots: DataFrame, sink: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Keep the upsert sink ``sink`` holding each batch's current tally."""
    return _start_upsert(election_running_stream(ballots), sink, checkpoint, "stream_election_running", **trigger)


def band_counts_stream(grades: DataFrame) -> DataFrame:
    """Per class, pass, resit and fail counts over every distinct record so far."""
    cols = grade_plan.summary_columns()
    g = grade_plan.with_mean(_distinct(grades))
    return g.groupBy("batch_id").agg(*[cols[n].alias(n) for n in ("n_pass", "n_resit", "n_fail")])


def start_band_counts(
    grades: DataFrame, sink: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Keep the upsert sink ``sink`` holding each class's current band counts."""
    return _start_upsert(band_counts_stream(grades), sink, checkpoint, "stream_band_counts", **trigger)


def start_reject_invalid(
    ballots: DataFrame, accepted: str, rejected: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Route distinct attempts with a code in 1 to 6 to ``accepted`` and the rest to ``rejected``."""
    attempts = _distinct(ballots).select(*ballot_plan.BALLOT_COLUMNS)
    ok = is_valid_code("code")

    def handle(mb: DataFrame, epoch: int) -> None:
        mb = mb.persist()
        try:
            write_epoch(mb.where(ok), accepted, epoch)
            write_epoch(mb.where(~ok), rejected, epoch)
        finally:
            mb.unpersist()

    return _start_batches(attempts, handle, checkpoint, "append", "stream_reject_invalid", **trigger)


def start_token_intake(
    uploads: DataFrame,
    good: str,
    bad: str,
    unknown: str,
    checkpoint: str,
    kind: str = "people",
    **trigger,
) -> StreamingQuery:
    """Parse uploads of layout ``kind`` as they arrive.

    Good records go to ``good``, malformed or cut-short records with their raw
    tokens and reason to ``bad``, and uploads of a missing or unknown layout to
    ``unknown``.  A repeated upload (same batch_id) is parsed once.
    """
    distinct = _distinct(uploads, ["batch_id"])

    def handle(mb: DataFrame, epoch: int) -> None:
        mb = mb.persist()
        try:
            ok, not_ok = upload_plan.intake(mb, kind)
            write_epoch(ok, good, epoch)
            write_epoch(not_ok, bad, epoch)
            write_epoch(upload_plan.unknown_kind_uploads(mb), unknown, epoch)
        finally:
            mb.unpersist()

    return _start_batches(distinct, handle, checkpoint, "append", "stream_token_intake", **trigger)


# ---------------------------------------------------------------- quota jobs


def _start_quota(
    stream: DataFrame,
    n: int,
    payload: list[str],
    report: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    name: str,
    valid=None,
    **trigger,
) -> StreamingQuery:
    """Report the groups whose first ``n`` records change; the records are kept in the checkpoint folder."""
    store = f"{checkpoint.rstrip('/')}/first-records"

    def handle(mb: DataFrame, epoch: int) -> None:
        kept = upserts_before(mb.sparkSession, store, ["batch_id"], epoch)
        changed = changed_firsts(mb, kept, n, payload, valid=valid).persist()
        try:
            write_upserts(changed, store, epoch, ["batch_id"])
            full = changed.where(F.size("firsts") == n).select("batch_id", F.inline("firsts"))
            write_upserts(report(full), sink, epoch, ["batch_id"])
        finally:
            changed.unpersist()

    return _start_batches(stream, handle, checkpoint, "append", name, **trigger)


def start_quota_tally(ballots: DataFrame, sink: str, checkpoint: str, n: int = ballot_plan.BALLOT_QUOTA, **trigger):
    """Upsert each batch's election result once its first ``n`` valid ballots are known."""
    return _start_quota(
        ballots,
        n,
        ["code"],
        lambda mb: ballot_plan.quota_tally(mb, n=n),
        sink,
        checkpoint,
        "stream_quota_tally",
        valid=is_valid_code("code"),
        **trigger,
    )


def start_population_quota(people: DataFrame, sink: str, checkpoint: str, n: int = people_plan.PEOPLE_QUOTA, **trigger):
    """Upsert each batch's population report once its first ``n`` records are known."""
    names = ["n_over_50", "mean_height_10_20", "pct_under_40kg"]
    return _start_quota(
        people,
        n,
        ["age", "height_cm", "weight_kg"],
        lambda mb: people_plan.quota_measures(mb, names, n=n),
        sink,
        checkpoint,
        "stream_population_quota",
        **trigger,
    )


def start_grade_quota(grades: DataFrame, sink: str, checkpoint: str, n: int = grade_plan.GRADES_QUOTA, **trigger):
    """Upsert each class's grade report once its first ``n`` students are known."""
    names = ["n_pass", "n_resit", "n_fail", "class_mean"]
    return _start_quota(
        grades,
        n,
        ["grade1", "grade2"],
        lambda mb: grade_plan.quota_summary(mb, names, n=n),
        sink,
        checkpoint,
        "stream_grade_quota",
        **trigger,
    )


# ---------------------------------------------------------------- runs over a folder


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_classify(spark: SparkSession, root: str) -> DataFrame:
    """Run the classification stream over the grades in ``root``; the appended table."""
    run = new_run_dir(spark, "stream_classify")
    _finish(start_classify(stream_table(spark, root, "grades"), f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/sink")


def stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the running population measures over the people in ``root``; the current table."""
    run = new_run_dir(spark, "stream_summary")
    _finish(start_summary(stream_table(spark, root, "people"), f"{run}/sink", f"{run}/checkpoint"))
    return read_upserts(spark, f"{run}/sink", ["batch_id"])


def stream_election_running(spark: SparkSession, root: str) -> DataFrame:
    """Run the running full tally over the ballots in ``root``; the current table."""
    run = new_run_dir(spark, "stream_election_running")
    _finish(start_election_running(stream_table(spark, root, "ballots"), f"{run}/sink", f"{run}/checkpoint"))
    return read_upserts(spark, f"{run}/sink", ["batch_id"])


def stream_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the running band counts over the grades in ``root``; the current table."""
    run = new_run_dir(spark, "stream_band_counts")
    _finish(start_band_counts(stream_table(spark, root, "grades"), f"{run}/sink", f"{run}/checkpoint"))
    return read_upserts(spark, f"{run}/sink", ["batch_id"])


def stream_reject_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Run the reject routing over the ballots in ``root``; the rejects table."""
    run = new_run_dir(spark, "stream_reject_invalid")
    stream = stream_table(spark, root, "ballots")
    _finish(start_reject_invalid(stream, f"{run}/accepted", f"{run}/rejected", f"{run}/checkpoint"))
    return read_appended(spark, f"{run}/rejected")


def stream_token_intake(spark: SparkSession, root: str) -> DataFrame:
    """Run the people-upload intake over the uploads in ``root``; the good records."""
    run = new_run_dir(spark, "stream_token_intake")
    stream = stream_table(spark, root, "token_text")
    _finish(start_token_intake(stream, f"{run}/good", f"{run}/bad", f"{run}/unknown", f"{run}/checkpoint"))
    return read_appended(spark, f"{run}/good")


def stream_quota_tally(spark: SparkSession, root: str) -> DataFrame:
    """Run the quota tally over the ballots in ``root``; each batch's current result."""
    run = new_run_dir(spark, "stream_quota_tally")
    _finish(start_quota_tally(stream_table(spark, root, "ballots"), f"{run}/sink", f"{run}/checkpoint"))
    return read_upserts(spark, f"{run}/sink", ["batch_id"])


def stream_population_quota(spark: SparkSession, root: str) -> DataFrame:
    """Run the population quota stream over the people in ``root``; each batch's current report."""
    run = new_run_dir(spark, "stream_population_quota")
    _finish(start_population_quota(stream_table(spark, root, "people"), f"{run}/sink", f"{run}/checkpoint"))
    return read_upserts(spark, f"{run}/sink", ["batch_id"])


def stream_grade_quota(spark: SparkSession, root: str) -> DataFrame:
    """Run the grade quota stream over the grades in ``root``; each class's current report."""
    run = new_run_dir(spark, "stream_grade_quota")
    _finish(start_grade_quota(stream_table(spark, root, "grades"), f"{run}/sink", f"{run}/checkpoint"))
    return read_upserts(spark, f"{run}/sink", ["batch_id"])


def stream_overdue_records(spark: SparkSession, root: str) -> DataFrame:
    """Run the overdue alerts over each intake table and its receipts in ``root``; the alerts that stand."""
    run, found = new_run_dir(spark, "stream_overdue_records"), []
    for source, typed_at in TYPED_AT.items():
        records, receipts = stream_table(spark, root, source), stream_table(spark, root, f"{source}_receipts")
        _finish(start_overdue(records, receipts, typed_at, f"{run}/{source}", f"{run}/checkpoint-{source}"))
        found.append(read_alerts(spark, f"{run}/{source}").select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, found)
