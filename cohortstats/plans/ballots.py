"""Ballot intake: validation, decoding, tallies, the first-10-valid quota and
the bookkeeping of how each polling run filled it.

An attempt is one distinct ``(batch_id, seq)``.  Codes 1 to 4 are candidates,
5 the spoiled (null) vote and 6 the blank vote; any other code, or a NULL one,
is invalid and is retried, so it never uses up a place in the quota.  An
attempt's voter number is 1 plus the valid attempts of its batch with a smaller
seq; every per-attempt question about the quota (which invalid attempts were
read, which attempts came after the tenth valid ballot) is answered from that
number, computed once with the block-parallel running count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.functions import BALLOT_LABELS, decode, is_valid_code
from cohortstats.functions.codes import INVALID_MESSAGE
from cohortstats.operators import distinct_records, first_n, ordered_concat, with_slot
from cohortstats.session import tasks_for
from cohortstats.sources import read_table, write_split

BALLOT_COLUMNS = ["batch_id", "seq", "code", "cast_at"]

# Valid ballots one polling run reads.
BALLOT_QUOTA = 10

# Output column of each ballot code's count.
VOTE_COLUMNS: dict[int, str] = {
    1: "votes_1",
    2: "votes_2",
    3: "votes_3",
    4: "votes_4",
    5: "votes_null",
    6: "votes_blank",
}
TALLY_NAMES = list(VOTE_COLUMNS.values())
REPORT_NAMES = [*TALLY_NAMES, "total_votes", "pct_null", "pct_blank"]
FULL_NAMES = [*TALLY_NAMES, "total_votes", "n_invalid", "pct_null", "pct_blank"]


def valid() -> Column:
    return is_valid_code("code")


def tally_columns() -> dict[str, Column]:
    """Aggregate columns: each code's count, the invalid count and the row count."""
    code = F.col("code")
    cols = {name: F.count_if(code == F.lit(c)) for c, name in VOTE_COLUMNS.items()}
    cols["n_invalid"] = F.count_if(~valid())
    cols["_rows"] = F.count(F.lit(1))
    return cols


def with_shares(tally: DataFrame) -> DataFrame:
    """Add ``total_votes`` and the null and blank percentages of it (NULL when it is 0)."""
    total = sum((F.col(n) for n in TALLY_NAMES), F.lit(0).cast("long"))
    out = tally.withColumn("total_votes", total.cast("long"))
    for name, count in (("pct_null", "votes_null"), ("pct_blank", "votes_blank")):
        out = out.withColumn(name, F.try_divide(F.col(count), F.col("total_votes")) * F.lit(100))
    return out


def tally(ballots: DataFrame, names: Sequence[str], by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per batch over all its attempts (no quota), the named tally columns."""
    cols = tally_columns()
    counts = distinct_records(ballots).groupBy(*by).agg(*[cols[n].alias(n) for n in [*TALLY_NAMES, "n_invalid"]])
    return with_shares(counts).select(*by, *names)


def quota_tally(
    ballots: DataFrame,
    n: int = BALLOT_QUOTA,
    order: str = "seq",
    by: Sequence[str] = ("batch_id",),
    ok: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per batch, the tally of its first ``n`` valid attempts by ``order``.

    Invalid attempts are removed before the limit.  A batch with fewer than
    ``n`` valid attempts gives no row.
    """
    ok = valid() if ok is None else ok
    cols = tally_columns()
    top = first_n(ballots, n, order=order, by=by, valid=ok, tasks=tasks)
    counts = top.groupBy(*by).agg(cols["_rows"].alias("_rows"), *[cols[c].alias(c) for c in TALLY_NAMES])
    return with_shares(counts.where(F.col("_rows") == F.lit(n)).drop("_rows")).select(*by, *REPORT_NAMES)


def attempts_with_slot(ballots: DataFrame) -> DataFrame:
    """Distinct attempts of a stored table with ``valid`` and ``voter_no``."""
    slotted = with_slot(ballots, valid(), tasks=tasks_for(ballots))
    return slotted.withColumn("valid", valid())


# ---------------------------------------------------------------- jobs


def _ballots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ballots")


def ballots_clean(spark: SparkSession, root: str) -> DataFrame:
    """One row per attempt with its validity and category label."""
    b = distinct_records(_ballots(spark, root)).select(*BALLOT_COLUMNS)
    return b.withColumn("valid", valid()).withColumn("label", decode(F.col("code"), BALLOT_LABELS))


def publish_ballots_clean(spark: SparkSession, root: str, valid_path: str, quarantine_path: str) -> None:
    """Write valid attempts as a table and invalid attempts to a quarantine table."""
    write_split(ballots_clean(spark, root), F.col("valid"), valid_path, quarantine_path)


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each attempt's category label, NULL outside the code domain."""
    b = distinct_records(_ballots(spark, root))
    return b.select("batch_id", "seq", "code", decode(F.col("code"), BALLOT_LABELS).alias("label"))


def rejected_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts whose code is NULL or outside 1 to 6."""
    return distinct_records(_ballots(spark, root).where(~valid())).select(*BALLOT_COLUMNS)


def accepted_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts whose code is 1 to 6: the complement of ``rejected_attempts``."""
    return distinct_records(_ballots(spark, root).where(valid())).select(*BALLOT_COLUMNS)


def publish_rejects(spark: SparkSession, root: str, accepted_path: str, rejected_path: str) -> None:
    """Write the accepted and the rejected attempts as two tables."""
    b = distinct_records(_ballots(spark, root)).select(*BALLOT_COLUMNS)
    write_split(b, valid(), accepted_path, rejected_path)


def code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per polling run, every valid code's count over all attempts, zeros included."""
    return tally(_ballots(spark, root), TALLY_NAMES)


def null_blank_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per polling run, null and blank votes as percentages of all valid ballots."""
    return tally(_ballots(spark, root), ["pct_null", "pct_blank"])


def total_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per polling run, the sum of its six tallies."""
    return tally(_ballots(spark, root), ["total_votes"])


def election_summary_full(spark: SparkSession, root: str) -> DataFrame:
    """Per polling run, with no quota: tallies, invalid count and shares."""
    return tally(_ballots(spark, root), FULL_NAMES)


def election_overall(spark: SparkSession, root: str) -> DataFrame:
    """One row tallying every valid ballot of the whole table."""
    cols = tally_columns()
    counts = distinct_records(_ballots(spark, root)).agg(*[cols[n].alias(n) for n in [*TALLY_NAMES, "n_invalid"]])
    return with_shares(counts).select(*FULL_NAMES)


def codes_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Per polling run, every typed code in entry order joined by comma and space."""
    return ordered_concat(distinct_records(_ballots(spark, root)), "code", "codes")


def voter_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each attempt's validity and voter number; retries share the number they repeat."""
    return attempts_with_slot(_ballots(spark, root)).select("batch_id", "seq", "code", "valid", "voter_no")


def first_valid_ballots(spark: SparkSession, root: str, n: int = BALLOT_QUOTA) -> DataFrame:
    """The first 10 valid ballots of every run with their voter number."""
    b = _ballots(spark, root)
    top = first_n(b, n, valid=valid(), name="voter_no", tasks=tasks_for(b))
    return top.select("batch_id", "seq", "voter_no", "code")


def election_report(spark: SparkSession, root: str, n: int = BALLOT_QUOTA) -> DataFrame:
    """Per polling run, the tally of its first 10 valid ballots with null and blank shares."""
    b = _ballots(spark, root)
    return quota_tally(b, n=n, tasks=tasks_for(b))


def election_rejects(spark: SparkSession, root: str, n: int = BALLOT_QUOTA) -> DataFrame:
    """Invalid attempts read before the run met its quota, with the warning message."""
    s = attempts_with_slot(_ballots(spark, root))
    read = s.where(~F.col("valid") & (F.col("voter_no") <= F.lit(n)))
    return read.select("batch_id", "seq", "code", "voter_no", F.lit(INVALID_MESSAGE).alias("message"))


def unread_ballots(spark: SparkSession, root: str, n: int = BALLOT_QUOTA) -> DataFrame:
    """Attempts typed after the run's tenth valid ballot, which no report reads."""
    s = attempts_with_slot(_ballots(spark, root))
    return s.where(F.col("voter_no") > F.lit(n)).select(*BALLOT_COLUMNS)


def election_quota_status(spark: SparkSession, root: str, n: int = BALLOT_QUOTA) -> DataFrame:
    """Per polling run: attempts, valid ones, rejects read, whether the quota was met,
    the seq of the last ballot read and how many attempts came after it."""
    s = attempts_with_slot(_ballots(spark, root))
    v, slot = F.col("valid"), F.col("voter_no")
    agg = s.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(v).alias("n_valid"),
        F.count_if(~v & (slot <= F.lit(n))).alias("n_rejected_read"),
        F.max(F.when(v & (slot == F.lit(n)), F.col("seq"))).alias("last_read_seq"),
        F.count_if(slot > F.lit(n)).alias("n_unread"),
    )
    return agg.select(
        "batch_id",
        "n_attempts",
        "n_valid",
        "n_rejected_read",
        (F.col("n_valid") >= F.lit(n)).alias("quota_met"),
        "last_read_seq",
        "n_unread",
    )
