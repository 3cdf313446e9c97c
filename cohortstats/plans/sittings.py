"""Sittings at the terminals: when someone was typing, and how many terminals that took.

A batch occupies a terminal only while records are typed.  A pause of 30 minutes or more
ends a sitting.  Records of one half hour are never that far apart, so each batch is first
reduced to one row per half hour, map-side, and a window joins those.  Its rows grow
with the time that a batch took and not with its records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.operators import distinct_records
from cohortstats.plans.arrivals import TYPED_AT
from cohortstats.sources import read_table, write_table

PAUSE = "INTERVAL '30' MINUTE"


def _hour(moment: str) -> Column:
    """The clock hour of a timestamp without time zone."""
    return F.expr(f"{moment} - make_dt_interval(0, 0, minute({moment}), extract(SECOND FROM {moment}))")


def sittings(records: DataFrame, typed_at: str) -> DataFrame:
    """Per batch and sitting, ``first_at``, ``last_at`` and ``n_records``, the rows of ``records``."""
    typed = records.select("batch_id", F.col(typed_at).alias("_at"))
    halves = typed.groupBy("batch_id", _hour("_at").alias("_hour"), (F.minute("_at") >= 30).alias("_half")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    in_time = Window.partitionBy("batch_id").orderBy("_first")
    begins = F.expr(f"_first - lag(_last) OVER (PARTITION BY batch_id ORDER BY _first) >= {PAUSE}")
    marked = halves.withColumn("_begins", F.coalesce(begins, F.lit(False)).cast("int"))
    numbered = marked.withColumn("_sitting", F.sum("_begins").over(in_time))
    found = numbered.groupBy("batch_id", "_sitting").agg(F.min("_first").alias("first_at"), F.max("_last").alias("last_at"), F.sum("_n").alias("n_records"))
    return found.drop("_sitting")


def busiest_moments(open_: DataFrame) -> DataFrame:
    """Per clock hour, the most sittings (``first_at``, ``last_at``) open at one moment, and the earliest such moment.

    A sitting is cut at the hours it spans, so each hour is counted on its own.
    """
    hours = open_.withColumn("hour", F.explode(F.sequence(_hour("first_at"), _hour("last_at"), F.expr("INTERVAL '1' HOUR"))))
    begins = F.struct(F.greatest("first_at", "hour").alias("at"), F.lit(1).alias("n_begin"), F.lit(0).alias("n_end"))
    ends = F.struct(F.col("last_at").alias("at"), F.lit(0).alias("n_begin"), F.lit(1).alias("n_end"))
    ends_here = F.expr("last_at < hour + INTERVAL '1' HOUR")
    moments = hours.select("hour", F.inline(F.when(ends_here, F.array(begins, ends)).otherwise(F.array(begins))))
    moments = moments.groupBy("hour", "at").agg(F.sum("n_begin").alias("n_begin"), F.sum("n_end").alias("n_end"))
    so_far = Window.partitionBy("hour").orderBy("at")
    # A sitting is still open at its last moment.
    count = F.sum("n_begin").over(so_far) - F.sum("n_end").over(so_far) + F.col("n_end")
    best = F.min(F.struct((-F.col("n_open")).alias("n"), "at"))
    peaks = moments.withColumn("n_open", count).groupBy("hour").agg(best.alias("_best"))
    return peaks.select("hour", (-F.col("_best.n")).alias("max_open"), F.col("_best.at").alias("peak_at"))


def terminals_needed(spark: SparkSession, root: str) -> DataFrame:
    """Per intake table and hour, how many terminals were in use at the same time at most."""
    # A repeated record changes neither end of a sitting, so repeats may stay.
    peaks = [busiest_moments(sittings(read_table(spark, root, s), at)).select(F.lit(s).alias("source"), "*") for s, at in TYPED_AT.items()]
    return reduce(DataFrame.unionByName, peaks)


def publish_sittings(spark: SparkSession, root: str, path: str) -> None:
    """Write every sitting with its table, batch, first and last typed time and number of records."""
    found = [sittings(distinct_records(read_table(spark, root, s)), at).select(F.lit(s).alias("source"), "*") for s, at in TYPED_AT.items()]
    write_table(reduce(DataFrame.unionByName, found), path)
