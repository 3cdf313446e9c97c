"""The document operators on small rows, against plain Python and with odd input."""

from __future__ import annotations

import hashlib
import io
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortstats.llm import exact_dedup, licenses, mixing, packing, simhash, token_files
from cohortstats.llm.language import identify, learn_profiles
from cohortstats.llm.tokens import TextEncoder, tokenizer_path
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Invented texts: null, empty, blank, one word, copies, a repeated row, a null id, other scripts, a long text.
TEXTS = [None, "", " \t\n", "one", "the cat sat on the mat", "the cat sat on the mat", "The cat, sat. On 12 mats!", "ΣΑΣ İstanbul été <|endoftext|> x", "word " * 5000]
ODD = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)]
ODD += [ODD[4], (None, "no id", "en", "s1", 5)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path())
    return lambda text, end: np.array([*plain.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_encoder_agrees_with_the_library(ids):
    encoder = TextEncoder(tokenizer_path(), remember=3)
    for texts in ([t for t in TEXTS if t], ["a\x1cb c", "it's don't.", "Å éa, b.", ", . ,.", None]):
        found, ends = encoder.encode(pa.array(texts, pa.string()))
        assert [found[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [ids(t, 0)[:-1].tolist() for t in texts]


def test_token_files_give_back_every_document(spark, odd, ids, scratch):
    manifest = token_files.write_token_files(odd, f"{scratch}/files", tokenizer_path(), end_id=2)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted(r[0] for r in ODD if r[0] is not None)]
    texts, at = {r[0]: r[1] for r in ODD}, 0
    for r in rows:
        assert r.start == at and bytes(r.ids) == ids(texts[r.doc_id], 2).tobytes()
        at += len(r.ids) // 4
    held = [token_files.read_document(f"{scratch}/files", m.file, 6) for m in manifest.collect()]
    assert [x.tolist() for found in held for x in found] == [ids(TEXTS[6], 2).tolist()]


def test_a_damaged_frame_is_reported():
    out = io.BytesIO()
    token_files.write_frames(out, [(1, b"abcd" * 9), (2, b"efgh" * 9)])
    data = bytearray(out.getvalue())
    data[10] ^= 1  # deliberately corrupted for the test
    damaged = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert damaged.get(2) == [b"efgh" * 9]
    with pytest.raises(Exception):
        damaged.get(1)


def test_packing_places_every_id_once(odd, ids):
    rows = packing.pack(odd, tokenizer_path(), end_id=1, capacity=64, step=4).collect()
    texts, found, sequences = {r[0]: r[1] for r in ODD}, 0, {}
    for r in rows:
        assert bytes(r.ids) == ids(texts[r.doc_id], 1)[r.start : r.start + r.length].tobytes()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found += r.length
    assert found == sum(len(ids(r[1], 1)) for r in ODD)
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64


def test_pieces_that_fill_a_sequence_are_not_shuffled(odd):
    plan = packing.pack(odd, tokenizer_path(), end_id=1, capacity=64, step=4)._jdf.queryExecution().optimizedPlan().toString()
    full, shared = re.split(r"(?m)^(?=[+:]- )", plan)[1:]
    assert re.search(r"length#\d+L = 64\)", full) and "Window" not in full
    assert re.search(r"length#\d+L < 64\)", shared) and "Window" in shared


def test_cutting_patterns_meet_the_demand_with_little_waste():
    rng = np.random.default_rng(1)
    sizes, demand = np.unique(rng.integers(1, 65, 5000), return_counts=True)
    plan = packing.cutting_patterns(demand, sizes, 64)
    assert (sum(p * n for p, n in plan) == demand).all() and all(p @ sizes <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * (sizes @ demand) / 64 + 5


@pytest.mark.parametrize("budget", [0, 300, 1 << 20])
def test_contents_are_told_apart_at_any_memory_budget(budget):
    rng = random.Random(4)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(6))) for _ in range(400)] + [b"x" * 500] * 50
    records = ((b"\0" * 9 + hashlib.sha256(t).digest()[:3], t, [1]) for t in texts)
    found = exact_dedup.distinct_contents(records, lambda kept, new: kept.__setitem__(0, kept[0] + new[0]), max(budget, 1))
    assert sorted((t, n) for _, t, (n,) in found) == sorted((t, texts.count(t)) for t in set(texts))


def test_exact_groups_keep_the_newest_row(odd):
    rows = exact_dedup.exact_groups(odd).collect()
    groups = {}
    for r in ODD:
        groups.setdefault(r[1] or "", []).append(r[0])
    want = [(i, max((k for k in g if k is not None), default=None), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted((tuple(r[:3]) + (r.text_sha256,) for r in rows), key=repr) == sorted(want, key=repr)
    assert sum(r.kept for r in rows) == len(groups) and all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_near_links_join_all_fingerprints_in_reach(spark):
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(12):  # chains whose ends lie further apart than the radius
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 30)):
            prints.add(at)
            for _ in range(rng.randrange(1, 4)):
                at ^= 1 << rng.randrange(64)
    prints, root = sorted(prints), {}
    for p in prints:
        near = {root[q] for q in root if (p ^ q).bit_count() <= 2}
        root = {q: p if r in near else r for q, r in root.items()} | {p: p}
    signed = np.array(prints, "u8").view("i8").tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 2)
    stars = {r.node: r.root for r in simhash.components(links).collect()}
    want, got = {}, {}
    for p, s in zip(prints, signed):
        want.setdefault(root[p], set()).add(s)
        got.setdefault(stars.get(s, s), set()).add(s)
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))


def test_near_groups_of_odd_rows(odd):
    rows = {r.doc_id: r for r in simhash.near_groups(odd).collect()}
    assert [rows[i].fingerprint for i in range(3)] == ["0" * 16] * 3 and rows[2].component_id == 0
    assert rows[5].component_id == 4


def test_targets_share_out_the_excess():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.targets([0, 10], [5, 2]) == [0, 15] and mixing.targets([], []) == []


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 90), None, ("a", "b", None)[i % 7 % 3], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    first, again = (sorted(map(tuple, mixing.mix_totals(docs).collect())) for _ in range(2))
    assert first == again and all(r[4] <= 2 * r[1] for r in first)
    taken = {}
    for _, size, source_size, target, words in first:
        taken[source_size, target] = taken.get((source_size, target), 0) + words
    assert all(abs(words / target - 1) < 0.02 for (_, target), words in taken.items())


def test_mixed_documents_hold_the_words_of_the_mix(odd):
    totals = mixing.mix_totals(odd).agg(F.sum("taken")).first()[0]
    assert sum(len((r.text or "").split()) for r in mixing.mixed_documents(odd).collect()) == totals


def test_languages_are_told_by_their_letters(spark):
    words = {"en": "the and of with that house", "de": "der und von mit das haus schlich", "fr": "le et de avec que maison où"}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k, "s", 0) for i, k in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, DOCS)
    profiles = learn_profiles(docs, F.col("doc_id") < 90)
    found = identify(docs.where("doc_id >= 90").select("doc_id", "lang", "text"), profiles).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert [profiles.predict(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3


def test_templates_need_their_mandatory_words():
    auto = licenses.compile_template("x", "[this {2} is] licensed under the [big [old]] licence {1} end")
    yes = ["licensed under the licence end", "this is licensed under the big licence 3 end", "this fine work is licensed under the big old licence end"]
    no = ["licensed under the old licence end", "licensed under a licence end", "licensed under the licence 1 2 end", ""]
    assert all(any(True for _ in auto.matches(t.encode().split())) for t in yes)
    assert not any(any(True for _ in auto.matches(t.encode().split())) for t in no)


def test_license_scan_places_phrases(spark):
    text = "é1 The MIT-License. Released under the mit license; GNU General Public License"
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "mit licenses")], "doc_id long, text string")).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert got[1] == (13, 3, 2, 10, "gpl,mit", "gpl,mit,mit-notice", 1.0)
    assert got[2] == (0, 0, None, None, "", "", 0.0) and got[3][:2] == (2, 0)


def test_tables_without_rows_give_no_rows(spark, none, scratch):
    token_files.write_token_files(none, f"{scratch}/files", tokenizer_path(), end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/files").count() == 0
    for job in (lambda d: packing.pack(d, tokenizer_path()), exact_dedup.exact_groups, simhash.near_groups, mixing.mix_totals, mixing.mixed_documents, licenses.scan_licenses):
        assert job(none).count() == 0
    assert identify(none, learn_profiles(none, F.lit(True))).count() == 0


def test_spark_checksums_are_those_of_the_ids(spark):
    assert spark.sql("select crc32(X'01000000')").first()[0] == zlib.crc32(b"\1\0\0\0")
