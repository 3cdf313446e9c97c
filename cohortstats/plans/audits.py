"""Intake audits: repeated deliveries, batch sizes and implausible measures.

The reports take records as typed and count a repeated delivery once.  These
jobs show what that hides, so an operator can review the raw intake before the
reports are published:

* ``repeat_deliveries`` -- per table and batch, how many rows arrived and how
  many of them were copies that the clean loads drop;
* ``batch_sizes`` -- per table, how many batches hold each number of records,
  to size quotas and to spot a busy batch before it skews a job;
* ``measure_outliers`` -- per people and grades batch and measure, how many
  values are missing or outside a plausible range;
* ``upload_quality`` -- per uploaded text, its layout, how many tokens and
  records it holds, how many tokens are malformed and whether it ends in the
  middle of a record.

The record audits are grouped aggregates that combine map-side: the first
grouping is on the whole record key (so one huge batch spreads over every
task) and the per-batch grouping then receives at most one partial row per
batch and task.  The upload audit summarises each text inside its own row, so
only the small summaries move in the repeat-removal shuffle, never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.functions import count_where, outside
from cohortstats.operators.records import RECORD_KEY
from cohortstats.sources import read_table
from cohortstats.sources.tokens import LAYOUTS, normalized_kind, parse_field, tokens

# Intake tables whose records are one (batch_id, seq) each.
RECORD_TABLES = ("people", "grades", "ballots")
# Uploaded texts are one record per batch_id: a second row is a second delivery.
UPLOAD_TABLE = "token_text"

# Plausible ranges, both ends in, of the typed measures.  Ages in whole years
# (0 for infants), heights in centimetres, weights in kilograms, grades on the
# 0-to-10 scale of the grade reports.
PEOPLE_RANGES = {"age": (0, 120), "height_cm": (20, 250), "weight_kg": (0.5, 300.0)}
GRADE_RANGES = {"grade1": (0.0, 10.0), "grade2": (0.0, 10.0)}


def record_copies(raw: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record key with ``copies``, the number of rows that carry it."""
    return raw.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))


def batch_repeats(raw: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Per batch with at least one repeat: rows received, distinct records,
    records received more than once and rows the clean loads drop."""
    per_batch = record_copies(raw, key).groupBy("batch_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        count_where(F.col("copies") > 1).alias("n_repeated_records"),
    )
    return per_batch.withColumn("n_dropped", F.col("n_rows") - F.col("n_records")).where(F.col("n_dropped") > 0)


def size_distribution(raw: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Per batch size (distinct records in a batch): the number of batches of
    that size and the records they hold."""
    sizes = record_copies(raw, key).groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_size"))
    dist = sizes.groupBy("batch_size").agg(F.count(F.lit(1)).alias("n_batches"))
    return dist.withColumn("n_records", F.col("batch_size") * F.col("n_batches"))


def with_share(dist: DataFrame, by: str = "table") -> DataFrame:
    """Add ``pct_batches``: each size's batches as a percentage of the batches of its ``by`` group.

    A distribution holds one row per distinct batch size, so each window
    partition is a few hundred rows at most, however large the table.
    """
    total = F.sum("n_batches").over(Window.partitionBy(by))
    return dist.withColumn("pct_batches", F.col("n_batches") / total * F.lit(100))


def measure_problems(raw: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Per batch and measure with a problem: records, values outside the
    plausible range (NaN included) and missing values.

    Repeats are removed first so that each record counts once; all measures of
    a batch are counted in one aggregate and then turned into one row each.
    """
    records = raw.select("batch_id", "seq", *ranges).dropDuplicates(list(RECORD_KEY))
    counts = []
    for name, (low, high) in ranges.items():
        counts.append(count_where(outside(name, low, high)).alias(f"{name}__out"))
        counts.append(count_where(F.col(name).isNull()).alias(f"{name}__null"))
    per_batch = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_records"), *counts)
    long = per_batch.select(
        "batch_id",
        "n_records",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("measure"),
                        F.col(f"{name}__out").alias("n_out_of_range"),
                        F.col(f"{name}__null").alias("n_missing"),
                    )
                    for name in ranges
                ]
            )
        ).alias("m"),
    )
    return long.select(
        "batch_id", "m.measure", "n_records", "m.n_out_of_range", "m.n_missing"
    ).where((F.col("n_out_of_range") > 0) | (F.col("n_missing") > 0))


def _malformed_count(toks: Column, fields: Sequence[tuple[str, str]]) -> Column:
    """Number of tokens that do not parse as the field their position gives."""
    k = len(fields)

    def bad(t: Column, i: Column) -> Column:
        pos = i % F.lit(k)
        out = F.lit(False)
        for j, (_, kind) in enumerate(fields):
            out = F.when(pos == F.lit(j), parse_field(t, kind).isNull()).otherwise(out)
        return out

    return F.size(F.filter(toks, bad))


def _per_layout(value_of) -> Column:
    """``value_of(fields)`` of the layout named in ``kind``; NULL for an unknown layout."""
    out = None
    for name, fields in LAYOUTS.items():
        is_kind = F.col("kind") == F.lit(name)
        out = F.when(is_kind, value_of(fields)) if out is None else out.when(is_kind, value_of(fields))
    return out


def upload_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: trimmed lower-case layout, whether it is known, tokens,
    records, malformed tokens and ``trailing_tokens`` (tokens of an unfinished
    last record, 0 when the text ends on a whole record).

    Counts that depend on the layout are NULL for an unknown one.  Repeated
    uploads are identical, so their summaries are equal in every column and
    ``distinct`` keeps one with a hash aggregate (no sort of the summaries).
    """
    texts = uploads.select("batch_id", normalized_kind("kind").alias("kind"), tokens("text").alias("toks"), "received_at")
    toks = F.col("toks")
    n_tokens = F.size(toks)
    n_fields = _per_layout(lambda fields: F.lit(len(fields)))
    n_records = _per_layout(lambda fields: F.ceil(n_tokens / F.lit(len(fields))).cast("long"))
    malformed = _per_layout(lambda fields: _malformed_count(toks, fields))
    summary = texts.select(
        "batch_id",
        "kind",
        n_fields.isNotNull().alias("known_layout"),
        n_tokens.alias("n_tokens"),
        n_records.alias("n_records"),
        malformed.alias("n_malformed_tokens"),
        (n_tokens % n_fields).alias("trailing_tokens"),
        "received_at",
    )
    return summary.distinct()


def _tagged(table: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table"), *df.columns)


def repeat_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per table and batch, the rows that arrived more than once (uploaded texts included)."""
    parts = [_tagged(t, batch_repeats(read_table(spark, root, t).select(*RECORD_KEY))) for t in RECORD_TABLES]
    uploads = read_table(spark, root, UPLOAD_TABLE).select("batch_id")
    parts.append(_tagged(UPLOAD_TABLE, batch_repeats(uploads, ("batch_id",))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per intake table, the distribution of batch sizes after repeat removal."""
    parts = [_tagged(t, size_distribution(read_table(spark, root, t).select(*RECORD_KEY))) for t in RECORD_TABLES]
    return with_share(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def measure_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per people and grades batch, the measures missing or outside a plausible range."""
    people = _tagged("people", measure_problems(read_table(spark, root, "people"), PEOPLE_RANGES))
    grades = _tagged("grades", measure_problems(read_table(spark, root, "grades"), GRADE_RANGES))
    return people.unionByName(grades)


def upload_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded text, its layout, tokens, records, malformed tokens and unfinished last record."""
    return upload_summary(read_table(spark, root, UPLOAD_TABLE))
