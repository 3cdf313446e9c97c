"""Uploaded texts of records: intake into typed tables, quarantine of malformed
records and unknown layouts, and the population and election reports computed
straight from uploads.

Each upload (a ``token_text`` row) names its layout in ``kind`` (trimmed and
lower-cased before use).  Repeated uploads of the same ``batch_id`` are
identical and count once.  Texts are cut into tokens and records inside the
row.  The intake jobs move whole uploads to remove repeats; the reports cut out
the records that they need first and move only those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions import band, is_valid_code
from cohortstats.functions.bands import FAIL, PASS, RESIT
from cohortstats.plans import ballots as ballot_plan
from cohortstats.plans import grades as grade_plan
from cohortstats.plans import people as people_plan
from cohortstats.plans import reports
from cohortstats.sources import read_table, write_lines, write_table
from cohortstats.sources.tokens import (
    LAYOUTS,
    normalized_kind,
    parse_field,
    parse_int,
    record_array,
    record_problems,
    repaired,
    token_records,
    tokens,
    uploads_of_kind,
)


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_text")


def parsed_records(uploads: DataFrame, kind: str, keep_raw: bool = False) -> DataFrame:
    """All records of the uploads of one layout, malformed fields NULL."""
    return token_records(uploads_of_kind(uploads, kind), LAYOUTS[kind], keep_raw=keep_raw)


def intake(uploads: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(good records, bad records) of one layout.

    A good record has every token present and well formed.  Bad records keep
    their raw tokens and the reason.
    """
    fields = LAYOUTS[kind]
    recs = parsed_records(uploads, kind, keep_raw=True).withColumn("reason", record_problems(fields))
    names = [f for f, _ in fields]
    good = recs.where(F.col("reason").isNull()).select("batch_id", "record_no", *names)
    bad = recs.where(F.col("reason").isNotNull()).select(
        "batch_id", "record_no", *[f"{f}_raw" for f in names], "reason"
    )
    return good, bad


def unknown_kind_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose layout is NULL or names no known layout."""
    kind = normalized_kind("kind")
    unknown = kind.isNull() | ~kind.isin(list(LAYOUTS))
    return uploads.where(unknown).dropDuplicates(["batch_id"])


def ballot_attempts(uploads: DataFrame) -> DataFrame:
    """One attempt per token of every ballot upload, with its code when well formed."""
    ups = uploads_of_kind(uploads, "ballots")
    toks = ups.select("batch_id", F.posexplode(tokens("text")).alias("_pos", "token"))
    code = parse_int(F.col("token"))
    return toks.select(
        "batch_id",
        (F.col("_pos") + F.lit(1)).cast("long").alias("attempt_no"),
        code.alias("code"),
        code.isNotNull().alias("well_formed"),
        "token",
    )


def leading_records(kind: str, n: int) -> Column:
    """The first ``n`` records of a text of one layout, in text order, malformed fields NULL."""
    fields = LAYOUTS[kind]
    raw = F.slice(record_array(F.col("text"), fields), 1, n)

    def typed(record: Column) -> Column:
        return F.struct(*[parse_field(record[f"{name}_raw"], type_).alias(name) for name, type_ in fields])

    return F.transform(raw, typed)


def leading_codes(n: int) -> Column:
    """The first ``n`` valid codes of a ballots text."""
    codes = F.filter(F.transform(tokens("text"), parse_int), lambda code: is_valid_code(code))
    return F.slice(codes, 1, n)


def cut_uploads(uploads: DataFrame, wanted: dict[str, Column]) -> dict[str, DataFrame]:
    """Per layout of ``wanted``, its uploads once each with ``records``, what the layout's column cuts from their text.

    Texts are read and cut once for all layouts, and only the cuts are shuffled, once.
    They travel in one struct, since Spark shares a shuffle only between equal columns.
    """
    kind = normalized_kind("kind")
    cuts = F.struct(*[F.when(kind == F.lit(name), cut).alias(name) for name, cut in wanted.items()])
    known = uploads.where(kind.isin(list(wanted))).select("batch_id", kind.alias("_kind"), cuts.alias("_cuts"))
    once = known.dropDuplicates(["batch_id", "_kind"])
    return {name: once.select("batch_id", F.col("_cuts")[name].alias("records")).where(F.col("records").isNotNull()) for name in wanted}


def people_measures(first: DataFrame, names: Sequence[str], n: int = people_plan.PEOPLE_QUOTA) -> DataFrame:
    """The named people measures of each upload over its first ``n`` ``records``."""
    rows = first.select("batch_id", F.posexplode("records").alias("seq", "_r"))
    return people_plan.quota_measures(rows.select("batch_id", "seq", "_r.*"), names, n=n)


def grade_measures(first: DataFrame, n: int = grade_plan.GRADES_QUOTA) -> DataFrame:
    """Band counts and class mean of each grades upload over its first ``n`` students, its ``records``.

    The means are added in record order inside the row, so the class mean is
    the same to the last digit on every run.
    """
    full = first.where(F.size("records") == F.lit(n))
    means = full.select(
        "batch_id", F.filter(F.transform("records", lambda r: (r["grade1"] + r["grade2"]) / 2), F.isnotnull).alias("means")
    )

    def in_band(name: str) -> Column:
        return F.size(F.filter("means", lambda m: band(m) == F.lit(name))).cast("long")

    total = F.aggregate("means", F.lit(0.0), lambda so_far, m: so_far + m)
    return means.select(
        "batch_id",
        in_band(PASS).alias("n_pass"),
        in_band(RESIT).alias("n_resit"),
        in_band(FAIL).alias("n_fail"),
        F.try_divide(total, F.size("means")).alias("class_mean"),
    )


def ballot_tally(first: DataFrame, n: int = ballot_plan.BALLOT_QUOTA) -> DataFrame:
    """Tally of each ballot upload over its first ``n`` valid codes, its ``records``."""
    return ballot_plan.quota_tally(first.select("batch_id", F.posexplode("records").alias("seq", "code")), n=n)


def repaired_tokens(uploads: DataFrame) -> DataFrame:
    """The malformed tokens that are well formed once repaired, with their numbers.

    Texts are cut where they are read; only the repaired tokens are shuffled, to drop
    those of repeated uploads.
    """
    def typed(fields):
        def repair(token: Column, i: Column) -> Column:
            """The token's field, text and number after repair; the number is NULL unless the token needed repair and could be."""
            field, value = F.lit(None).cast("string"), F.lit(None).cast("double")
            for at, (name, type_) in enumerate(fields):
                here = i % len(fields) == at
                mended = F.when(parse_field(token, type_).isNull(), parse_field(repaired(token), type_))
                field, value = F.when(here, name).otherwise(field), F.when(here, mended.cast("double")).otherwise(value)
            return F.struct(i.alias("place"), field.alias("field"), token.alias("token"), value.alias("value"))

        return repair

    kind, place, rescued = normalized_kind("kind"), F.col("_t.place"), F.lit(None)
    for name, fields in LAYOUTS.items():
        found = F.filter(F.transform(tokens("text"), typed(fields)), lambda t: t["value"].isNotNull())
        rescued = F.when(kind == name, found).otherwise(rescued)
    width = F.coalesce(*[F.when(kind == name, F.lit(len(fields))) for name, fields in LAYOUTS.items()])
    each = uploads.select("batch_id", width.alias("_width"), F.explode(rescued).alias("_t"))
    record_no = (F.floor(place / F.col("_width")) + 1).cast("long")
    return each.select("batch_id", record_no.alias("record_no"), "_t.field", "_t.token", "_t.value").dropDuplicates(["batch_id", "record_no", "field"])


def repaired_records(uploads: DataFrame, kind: str) -> DataFrame:
    """The quarantined records of one layout that are complete once their tokens are repaired, typed."""
    fields = LAYOUTS[kind]
    bad = intake(uploads, kind)[1]
    mended = [F.coalesce(parse_field(F.col(f"{f}_raw"), t), parse_field(repaired(F.col(f"{f}_raw")), t)).alias(f) for f, t in fields]
    return bad.select("batch_id", "record_no", *mended).dropna()


# ---------------------------------------------------------------- jobs


def cohort_text_records(spark: SparkSession, root: str) -> DataFrame:
    """Cohort uploads cut into (age, height) records, malformed or missing fields NULL."""
    return parsed_records(_uploads(spark, root), "cohort").select("batch_id", "record_no", "age", "height_cm")


def text_people_intake(spark: SparkSession, root: str) -> DataFrame:
    """Good person records of the people uploads."""
    return intake(_uploads(spark, root), "people")[0]


def text_grades_intake(spark: SparkSession, root: str) -> DataFrame:
    """Good student records of the grades uploads."""
    return intake(_uploads(spark, root), "grades")[0]


def text_ballots_intake(spark: SparkSession, root: str) -> DataFrame:
    """One attempt per token of the ballot uploads."""
    return ballot_attempts(_uploads(spark, root)).drop("token")


def publish_intake(spark: SparkSession, root: str, kind: str, good_path: str, quarantine_path: str) -> None:
    """Write the good records of one layout as a table and the bad ones to quarantine."""
    good, bad = intake(_uploads(spark, root), kind)
    write_table(good, good_path)
    write_table(bad, quarantine_path)


def publish_ballot_intake(spark: SparkSession, root: str, attempts_path: str, quarantine_path: str) -> None:
    """Write ballot attempts as a table and malformed tokens, with their raw text, to quarantine."""
    attempts = ballot_attempts(_uploads(spark, root))
    write_table(attempts.drop("token"), attempts_path)
    write_table(attempts.where(~F.col("well_formed")).select("batch_id", "attempt_no", "token"), quarantine_path)


def publish_unknown_uploads(spark: SparkSession, root: str, path: str) -> None:
    """Quarantine uploads whose layout is unknown or missing."""
    write_table(unknown_kind_uploads(_uploads(spark, root)), path)


def text_population_report(spark: SparkSession, root: str, n: int = people_plan.PEOPLE_QUOTA) -> DataFrame:
    """Population report per people upload over its first 10 records (malformed fields NULL)."""
    first = cut_uploads(_uploads(spark, root), {"people": leading_records("people", n)})["people"]
    return people_measures(first, ["n_over_50", "mean_height_10_20", "pct_under_40kg"], n)


def text_election_report(spark: SparkSession, root: str, n: int = ballot_plan.BALLOT_QUOTA) -> DataFrame:
    """Election result per ballot upload over its first 10 valid attempts."""
    return ballot_tally(cut_uploads(_uploads(spark, root), {"ballots": leading_codes(n)})["ballots"], n)


def upload_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every printed result line of every upload, by the program of its layout."""
    quotas = {"people": people_plan.PEOPLE_QUOTA, "cohort": people_plan.PEOPLE_QUOTA, "grades": grade_plan.GRADES_QUOTA}
    wanted = {kind: leading_records(kind, n) for kind, n in quotas.items()} | {"ballots": leading_codes(ballot_plan.BALLOT_QUOTA)}
    first = cut_uploads(_uploads(spark, root), wanted)
    population = people_measures(first["people"], ["n_over_50", "mean_height_10_20", "pct_under_40kg"])
    parts = {
        "population": reports.population_lines(population),
        "cohort": reports.cohort_lines(people_measures(first["cohort"], ["mean_height_over_50"])),
        "grades": reports.grade_lines(grade_measures(first["grades"])),
        "election": reports.election_lines(ballot_tally(first["ballots"])),
    }
    tagged = [df.select("batch_id", F.lit(program).alias("program"), "line_no", "line") for program, df in parts.items()]
    return reduce(DataFrame.unionByName, tagged)


def publish_upload_lines(spark: SparkSession, root: str, path: str) -> None:
    """Write the result lines of every upload as text, in one folder per program."""
    write_lines(upload_report_lines(spark, root), path, partition_by=["program"])


def upload_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed number of the uploads whose value is still plain."""
    return repaired_tokens(_uploads(spark, root))


def publish_repaired_records(spark: SparkSession, root: str, path: str) -> None:
    """Write the records rescued from quarantine, one table per layout (``<path>/<kind>``)."""
    for kind in LAYOUTS:
        write_table(repaired_records(_uploads(spark, root), kind), f"{path.rstrip('/')}/{kind}")
