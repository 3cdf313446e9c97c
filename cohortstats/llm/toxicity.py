"""Toxicity categories by a classifier chain.

Each category has a linear model over the words and word beginnings that tell
the categories apart; a beginning stands for all inflected forms of a word.
A later model also sees the chances that the earlier ones give.  For training
these come from models that did not see the row, so that the later ones learn
from chances as good as those of new texts.

Where labels tell only whether a text is toxic, the chain begins with kinds of
toxicity: groups of toxic texts that share telling words, in any language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.llm.linear import labelled_texts, logistic, sigmoid
from cohortstats.llm.stored import stored
from cohortstats.llm.tokens import chunks

LABELLED = 20_000  # labelled documents that the chain is learned from, at most
WORDS = 512  # words and beginnings that the models see, no two for the same documents
BEGINNINGS = (4, 5, 6, 7, 8)  # their lengths in bytes
RARE = 4  # documents that a word must be in
FOLDS = 5
KINDS = 2  # kinds of toxicity that are told apart where labels name none
RIDGE = 1 / 6  # a word stands for up to six forms that mark the same documents

_LETTERS = bytes(c if chr(c).isalpha() and c < 128 or c >= 128 else 32 for c in range(256))


def word_set(text: bytes | None) -> set[bytes]:
    """The distinct words of a text in UTF-8, A-Z in lower case, and their beginnings, marked by a hyphen."""
    words = set((text or b"").lower().translate(_LETTERS).split())
    return words.union(*({w[:n] + b"-" for w in words if len(w) > n} for n in BEGINNINGS))


def without_repeats(counted: Iterable[tuple[bytes, int]]) -> Iterator[bytes]:
    """The words of ``counted`` (word, documents) without those in the same documents as a beginning of theirs that came before.

    A beginning is in all documents of its words, so equal numbers mean the same documents.
    """
    begun = set()
    for word, docs in counted:
        stem = word.rstrip(b"-")
        if not any((stem[:n], docs) in begun for n in BEGINNINGS if n < len(stem)):
            if word != stem:
                begun.add((stem, docs))
            yield word


@dataclass
class Chain:
    categories: list[str]
    words: list[bytes]
    weights: list[np.ndarray]

    def table(self, texts: Sequence[bytes | None]) -> np.ndarray:
        place, table = {w: i for i, w in enumerate(self.words)}, np.zeros((len(texts), len(self.words) + 1))
        table[:, -1] = 1
        for row, text in enumerate(texts):
            table[row, [place[w] for w in word_set(text) & place.keys()]] = 1
        return table

    def chances(self, table: np.ndarray) -> np.ndarray:
        """A column for each category, in the order of the chain."""
        for weights in self.weights:
            table = np.column_stack([table, sigmoid(table @ weights)])
        return table[:, len(self.words) + 1 :]


def fit_chain(chain: Chain, table: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> Chain:
    """Give ``chain`` its weights; row i is in fold i modulo ``folds``."""
    fold = np.arange(len(table)) % folds
    for k in range(len(chain.categories)):
        unseen, whole = np.zeros(len(table)), logistic(table, labels[:, k], RIDGE)
        for f in range(folds):
            weights = logistic(table[fold != f], labels[fold != f, k], RIDGE, start=whole)
            unseen[fold == f] = sigmoid(table[fold == f] @ weights)
        chain.weights.append(whole)
        table = np.column_stack([table, unseen])
    return chain


def kinds_of(table: np.ndarray, kinds: int, rounds: int = 20) -> np.ndarray:
    """A 0/1 column for each of up to ``kinds`` groups of rows that share words, by spherical k-means from rows far apart."""
    rows = table / np.maximum(np.sqrt((table**2).sum(axis=1, keepdims=True)), 1e-12)
    if len(rows) < kinds:
        return np.zeros((len(rows), 0))
    centres = rows[[0]]
    for _ in range(kinds - 1):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        group = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[group == k].sum(axis=0) for k in range(kinds)])
        centres = sums / np.maximum(np.sqrt((sums**2).sum(axis=1, keepdims=True)), 1e-12)
    return (group[:, None] == np.arange(kinds)).astype(float)


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = LABELLED, words: int = WORDS, kinds: int = 0) -> Chain:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` marks.

    ``labels`` has ``doc_id`` and a 0/1 column for each category, in the chain's
    order.  Rows with a null label are left out; of the others the first ``most`` by
    the hash of ``doc_id`` are used.  The words are those whose presence deviates most
    from independence of a category, by the chi-squared measure; one stands for all
    forms that are in the same documents, so that rarer languages find room too.
    With ``kinds`` the chain begins with so many groups of texts of the last category,
    named ``kind_1`` and so on; with fewer such texts there are none.
    """
    categories = list(categories)
    marks = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna(subset=categories)
    sample = stored(labelled_texts(docs, marks, most).withColumn("text", F.col("text").cast("binary")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, hits = Counter(), [Counter() for _ in categories]
        for batch in batches:
            for text, *marks in zip(*(batch.column(c).to_pylist() for c in ("text", *categories))):
                found = word_set(text)
                totals.update(found)
                for mark, hit in zip(marks, hits):
                    if mark:
                        hit.update(found)
        columns = [pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())]
        columns += [pa.array([hit[w] for w in totals], pa.int64()) for hit in hits]
        yield pa.RecordBatch.from_arrays(columns, ["word", "docs", *categories])

    schema = "word binary, docs long, " + ", ".join(f"`{c}` long" for c in categories)
    counted = sample.repartition(8).select("text", *categories).mapInArrow(count, schema).groupBy("word").agg(F.sum("docs").alias("docs"), *(F.sum(c).alias(c) for c in categories))
    n, *positive = sample.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(c), F.lit(0)) for c in categories)).first()

    def surprise(category: str, total: int):
        expected = F.col("docs") * F.lit(total / max(n, 1))
        return F.when(expected > 0, F.pow(F.col(category) - expected, 2.0) / expected / (1 - F.col("docs") / (n + 1))).otherwise(0.0)

    most_telling = sum((surprise(c, p) for c, p in zip(categories, positive)), F.lit(0.0))
    forms = len(BEGINNINGS) + 1  # of a word, at most, that can be in the same documents
    telling = counted.where(F.col("docs") >= RARE).orderBy(most_telling.desc(), "word").select("word", "docs").limit(words * forms).collect()
    chosen = list(islice(without_repeats((bytes(r.word), r.docs) for r in telling), words))
    chain = Chain(categories, chosen, [])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.packbits(chain.table(batch.column("text").to_pylist()).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([b.tobytes() for b in bits], pa.binary()), *(batch.column(c) for c in categories)], ["doc_id", "table", *categories])

    schema = "doc_id long, table binary, " + ", ".join(f"`{c}` int" for c in categories)
    known = sorted(sample.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *categories).mapInArrow(rows, schema).collect(), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    if not known:
        return Chain(categories, [], [np.array([-35.0, *[0.0] * k]) for k in range(len(categories))])
    bits = np.frombuffer(b"".join(bytes(r.table) for r in known), np.uint8).reshape(len(known), -1)
    table, marked = np.unpackbits(bits, axis=1, count=len(chosen) + 1).astype(float), np.array([r[2:] for r in known], dtype=float)
    hits = marked[:, -1] == 1
    groups = kinds_of(table[hits][:, :-1], kinds) if kinds else np.zeros((0, 0))
    if groups.shape[1]:
        earlier = np.zeros((len(table), kinds))
        earlier[hits] = groups
        marked = np.hstack([earlier, marked])
        chain.categories = [*(f"kind_{k + 1}" for k in range(kinds)), *categories]
    return fit_chain(chain, table, marked)


def predict_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with a chance for each category in place of ``text`` and of columns of these names; a null text counts as empty."""
    docs = docs.drop(*chain.categories)
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(*others, *(F.lit(0.0).alias(c) for c in chain.categories)).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = chain.chances(chain.table(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *map(pa.array, found.T)], [*others, *chain.categories])

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(predict, schema)
