"""Batches that were typed twice under different ids.

Two batches are the same sitting typed again if they share most of their records, so
this is a join of sets by similarity.  Comparing all pairs is not needed: if two batches
share at least 80 percent of the larger one, they also share one of the few rarest
records of each (the prefix).  Only batches that meet in a prefix are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.operators import distinct_records
from cohortstats.plans.people import PEOPLE_QUOTA
from cohortstats.sources import read_table

MEASURES = ["age", "height_cm", "weight_kg"]
SHARED_PERCENT = 80


def shared_batches(people: DataFrame, least: int = PEOPLE_QUOTA, percent: int = SHARED_PERCENT) -> DataFrame:
    """Pairs of batches of at least ``least`` records that share ``percent`` of the larger one's records.

    Records match when all measures do, NULL with NULL and NaN with NaN, and each is
    used once: the k-th record with the same measures matches the k-th of the other batch.
    """
    records = distinct_records(people)
    # Equal records of a batch are told apart by their number, which makes the batch a set.
    counted = records.groupBy("batch_id", *MEASURES).agg(F.count(F.lit(1)).alias("_same"))
    sizes = counted.groupBy("batch_id").agg(F.sum("_same").alias("n"))
    content = F.struct(*MEASURES).alias("item")
    items = counted.select("batch_id", content, F.explode(F.sequence(F.lit(1).cast("long"), "_same")).alias("nth"))
    items = items.join(sizes.where(F.col("n") >= least), "batch_id")

    common = items.groupBy("item", "nth").agg(F.count(F.lit(1)).alias("_batches"))
    # An item that no other batch has takes a place in the prefix but leads to no pair.
    ranked = items.join(common, ["item", "nth"]).withColumn("_rank", F.row_number().over(Window.partitionBy("batch_id").orderBy("_batches", F.xxhash64("item", "nth"), "item", "nth")))
    needed = F.expr(f"(n * {percent} + 99) div 100")
    prefix = ranked.where((F.col("_rank") <= F.col("n") - needed + 1) & (F.col("_batches") > 1)).select("batch_id", "n", "item", "nth")

    other = prefix.select(F.col("batch_id").alias("other_batch_id"), F.col("n").alias("n_other"), "item", "nth")
    alike = (F.least("n", "n_other") * 100 >= F.greatest("n", "n_other") * percent) & (F.col("batch_id") < F.col("other_batch_id"))
    pairs = prefix.join(other, ["item", "nth"]).where(alike).select("batch_id", "other_batch_id", "n", "n_other").distinct()

    mine = items.select("batch_id", "item", "nth")
    theirs = mine.withColumnRenamed("batch_id", "other_batch_id")
    shared = pairs.join(mine, "batch_id").join(theirs, ["other_batch_id", "item", "nth"])
    found = shared.groupBy("batch_id", "other_batch_id").agg(F.first("n").alias("n_records"), F.first("n_other").alias("n_other"), F.count(F.lit(1)).alias("n_shared"))
    return found.where(F.col("n_shared") * 100 >= F.greatest("n_records", "n_other") * percent)


def retyped_batches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of people batches that are the same sitting, typed twice."""
    return shared_batches(read_table(spark, root, "people"))
