"""Comparisons across batches: class places, candidate standings and growth percentiles.

Each job first reduces its table to a few distinct values or one row, and ranks those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.operators import distinct_records
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.sources import read_table

CANDIDATES = (1, 2, 3, 4)

# Percentiles of a growth chart: low, middle and high.
GROWTH_PERCENTS = (3, 50, 97)

# Chance alone takes chi-square with 5 degrees of freedom above this once in a thousand times.
CHI_SQUARE_LIMIT = 20.515


def class_places(report: DataFrame) -> DataFrame:
    """Add ``place`` and ``pct_below`` to each class whose ``class_mean`` is a number.

    Classes are counted per distinct mean, and means per whole grade, so no
    window sees the classes themselves.
    """
    ranked = report.where(F.col("class_mean").isNotNull() & ~F.isnan("class_mean"))
    means = ranked.groupBy("class_mean").agg(F.count(F.lit(1)).alias("_same")).withColumn("_whole", F.floor("class_mean"))
    lower = Window.orderBy("_whole").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_whole").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wholes = means.groupBy("_whole").agg(F.sum("_same").alias("_in"))
    wholes = wholes.select("_whole", F.sum("_in").over(lower).alias("_lower"), F.sum("_in").over(every).alias("_all"))
    within = Window.partitionBy("_whole").orderBy("class_mean").rowsBetween(Window.unboundedPreceding, -1)
    placed = means.withColumn("_within", F.sum("_same").over(within)).join(wholes, "_whole")
    below = F.coalesce("_lower", F.lit(0)) + F.coalesce("_within", F.lit(0))
    places = placed.select(
        "class_mean",
        (F.col("_all") - below - F.col("_same") + 1).alias("place"),
        (below / F.col("_all") * F.lit(100)).alias("pct_below"),
    )
    return ranked.join(places, "class_mean")


def standings(report: DataFrame) -> DataFrame:
    """Four rows, one per candidate: votes, share, batches won and tied, and place."""
    sums = [F.coalesce(F.sum("total_votes"), F.lit(0)).alias("_total")]
    for k in CANDIDATES:
        own, best = F.col(f"votes_{k}"), F.greatest(*[f"votes_{o}" for o in CANDIDATES if o != k])
        sums += [
            F.coalesce(F.sum(own), F.lit(0)).alias(f"_votes_{k}"),
            F.count_if(own > best).alias(f"_won_{k}"),
            F.count_if((own == best) & (own > 0)).alias(f"_tied_{k}"),
        ]
    rows = []
    for k in CANDIDATES:
        votes = F.col(f"_votes_{k}")
        ahead = sum(((F.col(f"_votes_{o}") > votes).cast("long") for o in CANDIDATES if o != k), F.lit(1).cast("long"))
        rows.append(
            F.struct(
                F.lit(k).alias("candidate"),
                votes.alias("votes"),
                (F.try_divide(votes, F.col("_total")) * F.lit(100)).alias("pct_votes"),
                F.col(f"_won_{k}").alias("n_won"),
                F.col(f"_tied_{k}").alias("n_tied"),
                ahead.alias("place"),
            )
        )
    return report.agg(*sums).select(F.inline(F.array(*rows)))


def growth_percentiles(people: DataFrame) -> DataFrame:
    """Per age, the typed heights and weights that 3, 50 and 97 percent do not exceed.

    Equal values are counted first, map-side, so the ordered window holds the
    distinct values of an age however many people share it.  Whole-number
    arithmetic decides which value reaches a percentage.
    """
    weight = F.when(~F.isnan("weight_kg"), F.col("weight_kg"))
    typed = F.array(
        F.struct(F.lit("height").alias("measure"), F.col("height_cm").cast("double").alias("value")),
        F.struct(F.lit("weight").alias("measure"), weight.alias("value")),
    )
    aged = distinct_records(people).where(F.col("age").isNotNull())
    counts = aged.select("age", F.inline(typed)).groupBy("age", "measure", "value").agg(F.count(F.lit(1)).alias("n"))

    whole = Window.partitionBy("age", "measure")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    placed = counts.withColumn("upto", F.sum(known).over(upto)).withColumn("known", F.sum(known).over(whole))

    def percentile(measure: str, percent: int):
        reached = F.col("upto") * 100 >= F.col("known") * percent
        return F.min(F.when((F.col("measure") == measure) & reached, F.col("value")))

    return placed.groupBy("age").agg(
        F.sum(F.when(F.col("measure") == "height", F.col("n"))).alias("n_records"),
        *[percentile("height", p).cast("int").alias(f"height_p{p}") for p in GROWTH_PERCENTS],
        *[percentile("weight", p).alias(f"weight_p{p}") for p in GROWTH_PERCENTS],
    )


def unusual_results(report: DataFrame, limit: float = CHI_SQUARE_LIMIT) -> DataFrame:
    """The election reports whose tallies differ from the overall shares by more than chance explains.

    ``chi_square`` adds up, over the tallies, the squared difference from the number
    expected at the overall share, divided by that number.  A tally that is 0 everywhere
    does not count.
    """
    names = ballot_plan.TALLY_NAMES
    # The constant key lets the one row of sums meet every report.
    sums = report.groupBy(F.lit(0).alias("_all")).agg(F.sum("total_votes").alias("_votes"), *[F.sum(c).alias(f"_{c}") for c in names])
    compared = report.withColumn("_all", F.lit(0)).join(F.broadcast(sums), "_all")

    def part(name: str):
        expected = F.col(f"_{name}") / F.col("_votes") * F.col("total_votes")
        return F.when(F.col(f"_{name}") > 0, (F.col(name) - expected) * (F.col(name) - expected) / expected).otherwise(0.0)

    scored = compared.withColumn("chi_square", sum((part(c) for c in names), F.lit(0.0)))
    return scored.where(F.col("chi_square") > limit).select("batch_id", *names, "chi_square")


def outside_chart(people: DataFrame, chart: DataFrame) -> DataFrame:
    """The people whose height or weight lies below the lowest or above the highest percentile of their age."""
    low, high = GROWTH_PERCENTS[0], GROWTH_PERCENTS[-1]

    def flag(value, measure: str):
        return F.when(value < F.col(f"{measure}_p{low}"), "low").when(value > F.col(f"{measure}_p{high}"), "high")

    weight = F.when(~F.isnan("weight_kg"), F.col("weight_kg"))
    flagged = distinct_records(people).join(chart, "age").select(
        "batch_id", "seq", "age", "height_cm", "weight_kg", flag(F.col("height_cm"), "height").alias("height_flag"), flag(weight, "weight").alias("weight_flag")
    )
    return flagged.where(F.col("height_flag").isNotNull() | F.col("weight_flag").isNotNull())


# ---------------------------------------------------------------- jobs


def class_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All classes by their class mean, with the share of classes each leaves behind."""
    ranked = class_places(grade_plan.grade_report(spark, root))
    return ranked.select("batch_id", "class_mean", "n_pass", "place", "pct_below")


def election_standings(spark: SparkSession, root: str) -> DataFrame:
    """The four candidates over all election reports."""
    return standings(ballot_plan.election_report(spark, root))


def growth_chart(spark: SparkSession, root: str) -> DataFrame:
    """Low, middle and high heights and weights for each year of age."""
    return growth_percentiles(read_table(spark, root, "people"))


def recount_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Polling batches whose result is too far from the overall one to be chance."""
    return unusual_results(ballot_plan.election_report(spark, root))


def growth_screening(spark: SparkSession, root: str) -> DataFrame:
    """Everyone whose height or weight is unusual for their age."""
    people = read_table(spark, root, "people")
    return outside_chart(people, growth_percentiles(people))
