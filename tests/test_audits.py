"""Intake audits on small hand-built tables with repeats, nulls, NaN and values
on the edges of the plausible ranges, checked against counts made in Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cohortstats.functions import outside
from cohortstats.plans.audits import (
    GRADE_RANGES,
    PEOPLE_RANGES,
    batch_repeats,
    measure_problems,
    size_distribution,
    upload_summary,
    with_share,
)
from helpers import GRADES, PEOPLE, UPLOADS

T0 = dt.datetime(2026, 3, 2, 8, 0)


def _people_rows(seed: int = 7):
    rnd = random.Random(seed)
    ages = [0, 120, -1, 121, 999, None, 35, 64]
    heights = [20, 250, 19, 251, 0, None, 170]
    weights = [0.5, 300.0, 0.4, 300.1, float("nan"), None, 72.5, -1.0]
    rows = []
    for b, size in [(1, 3), (2, 10), (3, 200)]:
        for s in rnd.sample(range(1, size * 3), size):
            rows.append((b, s, rnd.choice(ages), rnd.choice(heights), rnd.choice(weights), T0))
    repeats = rnd.sample(rows, 15) + rows[:2]  # some rows arrive twice, one of them three times
    rows += repeats + rows[:1]
    rnd.shuffle(rows)
    return rows


def test_batch_repeats_matches_counts(spark):
    rows = _people_rows()
    df = spark.createDataFrame(rows, PEOPLE).repartition(5)
    got = {r.batch_id: (r.n_rows, r.n_records, r.n_repeated_records, r.n_dropped) for r in batch_repeats(df).collect()}
    copies = Counter((r[0], r[1]) for r in rows)
    want = {}
    for b in {r[0] for r in rows}:
        mine = [c for (bb, _), c in copies.items() if bb == b]
        dropped = sum(mine) - len(mine)
        if dropped:
            want[b] = (sum(mine), len(mine), sum(1 for c in mine if c > 1), dropped)
    assert got == want


def test_size_distribution_and_share(spark):
    rows = _people_rows()
    df = spark.createDataFrame(rows, PEOPLE).repartition(7)
    dist = size_distribution(df).withColumn("table", F.lit("people"))
    got = {r.batch_size: (r.n_batches, r.n_records, round(r.pct_batches, 9)) for r in with_share(dist).collect()}
    sizes = Counter(len({s for b2, s, *_ in rows if b2 == b}) for b in {r[0] for r in rows})
    total = sum(sizes.values())
    want = {k: (v, k * v, round(v / total * 100, 9)) for k, v in sizes.items()}
    assert got == want


def _out(v, low, high):
    return v is not None and (math.isnan(v) or v < low or v > high)


def test_measure_problems_people(spark):
    rows = _people_rows()
    df = spark.createDataFrame(rows, PEOPLE).repartition(4)
    got = {(r.batch_id, r.measure): (r.n_records, r.n_out_of_range, r.n_missing)
           for r in measure_problems(df, PEOPLE_RANGES).collect()}
    records = {(r[0], r[1]): r for r in rows}
    want = {}
    for b in {r[0] for r in rows}:
        mine = [r for (bb, _), r in records.items() if bb == b]
        for i, (name, (low, high)) in enumerate(PEOPLE_RANGES.items()):
            vals = [r[2 + i] for r in mine]
            n_out = sum(1 for v in vals if _out(v, low, high))
            n_null = sum(1 for v in vals if v is None)
            if n_out or n_null:
                want[(b, name)] = (len(mine), n_out, n_null)
    assert got == want


def test_measure_problems_grades_edges(spark):
    # Grades on both ends of the scale are plausible; just past them, NaN and null are not.
    rows = [
        (1, 1, 0.0, 10.0, T0),
        (1, 2, -0.25, 10.25, T0),
        (1, 2, -0.25, 10.25, T0),
        (1, 3, float("nan"), None, T0),
        (2, 1, 5.0, 7.5, T0),
    ]
    df = spark.createDataFrame(rows, GRADES)
    got = sorted(tuple(r) for r in measure_problems(df, GRADE_RANGES).collect())
    assert got == [(1, "grade1", 3, 2, 0), (1, "grade2", 3, 1, 1)]


def test_outside_keeps_null_unknown(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (11.0,)], "x double")
    got = [r[0] for r in df.select(outside("x", 0, 10)).collect()]
    assert got == [False, None, True, True]


def test_upload_summary_layouts_and_edges(spark):
    # Made-up uploads: mixed white space, malformed tokens, a cut-off last record,
    # an empty text, an unknown and a missing layout, and one upload sent twice.
    rows = [
        (1, " People\t", "30 170 70.5\r\n12a 150\t40,5  61 180", T0),
        (2, "grades", "7.5 8 -- 6", T0),
        (2, "grades", "7.5 8 -- 6", T0),
        (3, "ballots", "1 2 x7 99 \uff13", T0),
        (4, "cohort", "   \n\t ", T0),
        (5, "notes", "anything at all", T0),
        (6, None, "1 2 3", T0),
    ]
    got = {r.batch_id: tuple(r)[1:7] for r in upload_summary(spark.createDataFrame(rows, UPLOADS)).collect()}
    assert got == {
        1: ("people", True, 8, 3, 2, 2),
        2: ("grades", True, 4, 2, 1, 0),
        3: ("ballots", True, 5, 5, 2, 0),
        4: ("cohort", True, 0, 0, 0, 0),
        5: ("notes", False, 3, None, None, None),
        6: (None, False, 3, None, None, None),
    }
