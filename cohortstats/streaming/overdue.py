"""Alerts for records that the server has not logged within an hour of their typing.

Records and receipts arrive as one stream.  The server's clock is the latest receipt
seen, so a pause of the stream makes nothing overdue.  Receipts can arrive long after
their time, or before their record: what is known of each record is kept in a table next
to the checkpoint, and every micro-batch compares what was overdue before it with what
is overdue after it.  Only the differences are written, so an alert is raised once, and
withdrawn if a receipt turns up that was in time after all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortstats.operators.records import RECORD_KEY
from cohortstats.streaming.sinks import read_upserts, upserts_before, write_upserts

ALLOWED = "INTERVAL '1' HOUR"


def overdue(typed_at: Column, received_at: Column, clock: dt.datetime | None) -> Column:
    """Whether a record was due by ``clock`` without a receipt in time; never NULL."""
    due_at = typed_at + F.expr(ALLOWED)
    in_time = F.coalesce(received_at < due_at, F.lit(False))
    return F.coalesce(due_at <= F.lit(clock).cast("timestamp_ntz"), F.lit(False)) & ~in_time


def arrivals(records: DataFrame, receipts: DataFrame, typed_at: str) -> DataFrame:
    """Both streams as one, with ``typed_at`` or ``received_at``."""
    none = F.lit(None).cast("timestamp_ntz")
    typed = records.select(*RECORD_KEY, F.col(typed_at).alias("typed_at"), none.alias("received_at"))
    return typed.unionByName(receipts.select(*RECORD_KEY, none.alias("typed_at"), "received_at"))


def alert_changes(arrived: DataFrame, known: DataFrame | None, clock_before: dt.datetime | None, clock: dt.datetime | None) -> DataFrame:
    """What a micro-batch changes: records that it adds to, and those that become or cease to be overdue.

    Returns the record key, ``typed_at``, ``received_at``, ``is_new`` (something was
    added), ``was`` and ``is`` overdue.
    """
    new = arrived.groupBy(*RECORD_KEY).agg(F.min("typed_at").alias("_typed"), F.min("received_at").alias("_received"), F.lit(True).alias("_new"))
    if known is None:
        known = new.where("false").select(*RECORD_KEY, F.col("_typed").alias("typed_at"), F.col("_received").alias("received_at"))
    both = known.join(new, list(RECORD_KEY), "full")
    typed, received = F.coalesce("typed_at", "_typed"), F.least("received_at", "_received")
    found = both.select(
        *RECORD_KEY,
        typed.alias("typed_at"),
        received.alias("received_at"),
        F.coalesce("_new", F.lit(False)).alias("is_new"),
        overdue(F.col("typed_at"), F.col("received_at"), clock_before).alias("was"),
        overdue(typed, received, clock).alias("is"),
    )
    return found.where(F.col("is_new") | (F.col("was") != F.col("is")))


def start_overdue(records: DataFrame, receipts: DataFrame, typed_at: str, sink: str, checkpoint: str, name: str = "stream_overdue", available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the upsert sink ``sink`` holding an alert for every overdue record; read it with ``read_alerts``."""
    store, clocks = f"{checkpoint.rstrip('/')}/records", f"{checkpoint.rstrip('/')}/clock"

    def handle(mb: DataFrame, epoch: int) -> None:
        spark = mb.sparkSession
        last = upserts_before(spark, clocks, ["of"], epoch)
        before = last.first().clock if last is not None else None
        clock = max((c for c in (before, mb.agg(F.max("received_at")).first()[0]) if c is not None), default=None)
        changes = alert_changes(mb, upserts_before(spark, store, RECORD_KEY, epoch), before, clock).persist()
        try:
            write_upserts(changes.where("is_new").select(*RECORD_KEY, "typed_at", "received_at"), store, epoch, RECORD_KEY)
            alerts = changes.where(F.col("was") != F.col("is"))
            write_upserts(alerts.select(*RECORD_KEY, "typed_at", F.expr(f"typed_at + {ALLOWED}").alias("due_at"), F.col("is").alias("stands")), sink, epoch, RECORD_KEY)
            write_upserts(spark.createDataFrame([("server", clock)], "of string, clock timestamp_ntz"), clocks, epoch, ["of"])
        finally:
            changes.unpersist()

    writer = arrivals(records, receipts, typed_at).writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "10 seconds"}
    return writer.trigger(**trigger).start()


def read_alerts(spark, sink: str) -> DataFrame:
    """The alerts that stand: ``batch_id``, ``seq``, ``typed_at`` and ``due_at``."""
    return read_upserts(spark, sink, RECORD_KEY).where("stands").drop("stands")
