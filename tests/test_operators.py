"""Operators against brute-force answers computed in Python, with small block
and chunk sizes so that the many-block paths used by very large groups run."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortstats.functions import is_valid_code
from cohortstats.operators import (
    first_n,
    global_ordinal,
    ordered_concat,
    running_count,
    series_expand,
    split_valid,
    with_ordinal,
    with_slot,
)
from cohortstats.operators.series import int_range


def _random_attempts(seed: int, batches: int = 5, size: int = 60):
    rnd = random.Random(seed)
    rows = []
    for b in range(batches):
        seqs = rnd.sample(range(1, size * 6), size if b else size * 4)
        for s in seqs:
            rows.append((b, s, rnd.choice([1, 2, 3, 4, 5, 6, 0, 7, None])))
    rows += rnd.sample(rows, 10)  # repeated deliveries
    rnd.shuffle(rows)
    return rows


def _by_batch(rows):
    out = {}
    for b, s, c in set(rows):
        out.setdefault(b, []).append((s, c))
    return {b: sorted(v) for b, v in out.items()}


def test_ordinal_and_slot_match_brute_force_across_blocks(spark):
    rows = _random_attempts(1)
    df = spark.createDataFrame(rows, "batch_id long, seq long, code int").repartition(7)
    ok = is_valid_code("code")
    ordinals = with_ordinal(df, block_size=16).collect()
    slots = with_slot(df, ok, block_size=16).collect()
    expected_ord, expected_slot = {}, {}
    for b, recs in _by_batch(rows).items():
        n_valid = 0
        for i, (s, c) in enumerate(recs):
            expected_ord[(b, s)] = i + 1
            expected_slot[(b, s)] = n_valid + 1
            n_valid += c in (1, 2, 3, 4, 5, 6)
    assert {(r.batch_id, r.seq): r.ordinal for r in ordinals} == expected_ord
    assert {(r.batch_id, r.seq): r.voter_no for r in slots} == expected_slot


def test_running_count_without_predicate(spark):
    df = spark.createDataFrame([(1, s) for s in (5, 1, 9, 33, 2)], "batch_id long, seq long")
    got = {r.seq: r.before for r in running_count(df, "before", block_size=4).collect()}
    assert got == {1: 0, 2: 1, 5: 2, 9: 3, 33: 4}


def test_first_n_with_and_without_validity(spark):
    rows = _random_attempts(2)
    df = spark.createDataFrame(rows, "batch_id long, seq long, code int")
    plain = {(r.batch_id, r.seq): r.ordinal for r in first_n(df, 10).collect()}
    valid = {(r.batch_id, r.seq) for r in first_n(df, 10, valid=is_valid_code("code")).collect()}
    exp_plain, exp_valid = {}, set()
    for b, recs in _by_batch(rows).items():
        for i, (s, _) in enumerate(recs[:10]):
            exp_plain[(b, s)] = i + 1
        exp_valid |= {(b, s) for s, c in [r for r in recs if r[1] in (1, 2, 3, 4, 5, 6)][:10]}
    assert plain == exp_plain
    assert valid == exp_valid


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_global_ordinal_numbers_every_row_once(spark, reuse):
    rows = [(b, s, f"kept {b}") for b in range(-30, 300, 7) for s in range(1, 40, 3)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows + rows[:15], "batch_id long, seq long, note string").repartition(5)
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {(r.batch_id, r.seq, r.note): r.ordinal for r in global_ordinal(df, block_size=8, range_width=50).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert got == {key: i + 1 for i, key in enumerate(sorted(set(rows)))}


def test_global_ordinal_shuffles_the_table_once(spark, sf0001):
    numbered = global_ordinal(spark.read.parquet(f"{sf0001}/people.parquet").select("batch_id", "seq"))
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
    assert plan.count("FileScan") == 1


def test_ordered_concat_keeps_an_empty_text_in_a_block_of_its_own(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 9, ""), (1, 17, None)], "batch_id long, seq long, code string")
    assert ordered_concat(df, "code", "codes", block_size=8).first().codes == "a, "


def test_ordered_concat_across_blocks_skips_nulls(spark):
    rows = _random_attempts(4)
    df = spark.createDataFrame(rows, "batch_id long, seq long, code int").dropDuplicates(["batch_id", "seq"])
    got = {r.batch_id: r.codes for r in ordered_concat(df, "code", "codes", block_size=8).collect()}
    expected = {
        b: ", ".join(str(c) for _, c in recs if c is not None) for b, recs in _by_batch(rows).items()
    }
    assert got == expected


def test_ordered_concat_all_null_group_is_empty(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None)], "batch_id long, seq long, code int")
    assert ordered_concat(df, "code", "codes").collect()[0].codes == ""


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-20, 300)), min_size=1, max_size=8))
def test_series_expand_chunks_match_range(spark, bounds):
    df = spark.createDataFrame(list(enumerate(bounds)), "id long, n int")
    up = series_expand(df, F.lit(1), F.col("n"), chunk=7).collect()
    down = series_expand(df, F.col("n"), F.lit(1), step=-1, chunk=5).collect()
    expected = sorted((i, k) for i, n in enumerate(bounds) if n is not None for k in range(1, n + 1))
    assert sorted((r.id, r.k) for r in up) == expected
    assert sorted((r.id, r.k) for r in down) == expected


def test_int_range_both_directions(spark):
    assert [r.k for r in int_range(spark, 5, 1, step=-1).collect()] == [5, 4, 3, 2, 1]
    assert [r.k for r in int_range(spark, 15, 17).collect()] == [15, 16, 17]


def test_split_valid_partitions_rows(spark):
    rows = _random_attempts(5)
    df = spark.createDataFrame(rows, "batch_id long, seq long, code int")
    ok, bad = split_valid(df, is_valid_code("code"))
    assert ok.count() + bad.count() == len(rows)
    assert ok.where(~is_valid_code("code")).count() == 0
    assert bad.where(F.col("code").between(1, 6)).count() == 0


def test_repartitioning_changes_no_result(spark):
    rows = _random_attempts(6)
    df = spark.createDataFrame(rows, "batch_id long, seq long, code int")
    a = sorted(tuple(r) for r in with_slot(df.repartition(1), is_valid_code("code"), block_size=32).collect())
    b = sorted(tuple(r) for r in with_slot(df.repartition(9), is_valid_code("code"), block_size=32).collect())
    assert a == b


def test_only_large_groups_are_shuffled_for_block_totals(spark):
    df = spark.createDataFrame(_random_attempts(2), "batch_id long, seq long, code int")
    plan = with_slot(df, is_valid_code("code"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    # Before the totals are shuffled, an inner join keeps the rows of large groups alone.
    totals = plan[plan.index("REPARTITION_BY_COL") :]
    assert "Inner, BuildRight" in totals[totals.index("partial_count(if") :]
