"""The stages from documents to packed sequences: what each keeps, on rows made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators give columns of their own.
EXTRA = ["score", "lang_pred", "given", "row", "size", "pass", "runs", "taken", "all", "docs", "kept", "rows", "copy_of", "print", "component_id", "first", "part", "start", "length"]


def _prose(seed, words=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the river", "a stone", "walks by", "green hills", "of early", "house and", "quiet with"]) + str(rng.randrange(99)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _prose(i), "en" if i % 3 else None, ("a", "b", None)[i % 3], 1) for i in range(30)]
    rows += [(40, rows[3][1], "en", "a", 1), (41, _prose(5, 300), None, "b", 1), (42, _prose(5, 300) + " end", "en", "a", 1)]
    rows += [rows[7], (50, None, "en", "a", None), (51, "", None, None, 0), (52, "12 + 12", "en", "b", 7), (None, _prose(99), "en", "a", 1)]
    return spark.createDataFrame(rows, DOCS).select("*", *(F.lit(f"own {c}").alias(c) for c in EXTRA))


def _ids(df):
    return sorted((r[0] for r in df.select("doc_id").collect()), key=repr)


def test_texts_without_a_language_go(spark, docs):
    kept = pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("lang IS NULL OR `row` <> 'own row'").count() == 0
    assert _ids(kept) == _ids(docs.where("doc_id IS NULL OR doc_id NOT IN (50, 51, 52)"))


def test_texts_stay_where_no_language_is_given(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = pipeline.known_language(spark, unnamed, "")
    assert _ids(kept) == _ids(docs.where("doc_id IS NULL OR doc_id NOT IN (50, 51, 52)"))
    assert {r.lang for r in kept.collect()} == {"und"}


def test_one_of_equal_texts_stays(spark, docs):
    kept = pipeline.without_copies(spark, docs, "")
    want = [i for i in range(30) if i != 3] + [40, 41, 42, 51, 52, None]
    assert kept.columns == docs.columns and _ids(kept) == sorted(want, key=repr)


def test_one_of_near_copies_stays(spark, docs):
    distinct = docs.where("doc_id < 50 AND doc_id <> 40").dropDuplicates(["doc_id"])
    kept = pipeline.without_near_copies(spark, distinct, "")
    assert kept.columns == docs.columns and _ids(kept) == sorted([*range(30), 41], key=repr)


def test_no_text_of_a_repeated_id_is_lost_with_a_near_copy_of_the_other(spark):
    rows = [(1, _prose(1), "en", "a", 1), (2, _prose(2), "en", "a", 1), (2, _prose(1), "en", "a", 1)]
    kept = pipeline.without_near_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert {r.text for r in kept.collect()} == {_prose(1), _prose(2)}


def test_the_mix_keeps_the_columns_of_its_documents(spark, docs):
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("length(text) <> n_chars OR size <> 'own size'").count() == 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(set((r.text or "").split()) <= set(texts[r.doc_id].split()) for r in mixed.collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_tables_without_rows(spark, docs, name, stage):
    assert stage(spark, docs.where("false"), "").count() == 0


def test_all_stages_lead_to_full_sequences(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = pipeline.run(spark, scratch).collect()
    assert pieces and not {r.doc_id for r in pieces} & {3, 42, 50, 51, 52}
    used = {}
    for r in pieces:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048
