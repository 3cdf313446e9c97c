"""The jobs over a folder of tables: their columns, and what they promise, on rows made up for the test."""

from __future__ import annotations

import random
import re
import zlib

import pytest

from cohortstats.llm import jobs, mixing

WORDS = ["river", "stone", "walks", "green", "early", "house", "quiet", "under", "seven", "paper"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(8), str(tmp_path_factory.mktemp("documents"))
    rows, marks = [], []
    for i in range(240):
        good = i % 4 != 0
        text = " ".join(rng.choice(WORDS) for _ in range(rng.randrange(5, 60))) + ("." if good else " !!! $$$ ###" * 6)
        rows.append((i, text, "en", ("a", "b", None)[min(i % 7, 2)], len(text)))
        marks.append((i, int(good), 0))
    rows += [(900, None, None, "a", None), (901, "", "en", "b", 0), (902, "Under the MIT  License, mit license; General Public\nLicense!", "en", "c", 60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_quality_is_learned_from_other_documents_than_those_held_out(spark, folder):
    found = jobs.quality_scores(spark, folder)
    assert {"doc_id", "held_out", "score", "predicted"} <= set(found.columns)
    rows = found.collect()
    assert len(rows) == 243
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    unseen = [r for r in rows if r.held_out and r.doc_id < 240]
    assert sum(r.predicted == (r.doc_id % 4 != 0) for r in unseen) >= 0.95 * len(unseen)


def test_license_phrases_are_found_where_their_words_stand_together(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in jobs.license_notices(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        places = [(i, name) for p, name in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.base_labels or "") == (len(words), len(places), ",".join(sorted({n for _, n in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_the_mix_meets_its_targets_wherever_rows_lie(spark, folder, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK_DOCS", 20)  # several chunks for each source
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = {r.doc_id: r for r in mixing.mix_totals(docs.coalesce(1)).collect()}
    again = {r.doc_id: r for r in mixing.mix_totals(docs.repartition(7, "n_chars")).collect()}
    assert first == again and len(first) == 243
    source = {r.doc_id: r.source for r in docs.collect()}
    for name in ("a", "b", "c", None):
        rows = [r for i, r in first.items() if source[i] == name]
        assert sum(r.size for r in rows) == rows[0].source_size
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(1, 0.05 * rows[0].target)
    assert all(r.taken <= 2 * r.size for r in first.values())
