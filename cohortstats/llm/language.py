"""Language identification by rank-order profiles.

A language's profile ranks its most frequent letter n-grams.  A text is compared
by the ranks of its own: each n-gram counts how far its two ranks lie apart, or
the profile's full length where the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.llm.tokens import chunks

PROFILE = 400  # ranks of a profile and of a text
PER_LANGUAGE = 500  # labelled documents that a profile is made from, at most
UNKNOWN = "und"
BITS = 21  # of a code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three letters, repeats included; 0 in them marks a word's edge."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    pairs = codes[:-1] << np.uint64(BITS) | codes[1:]
    triples = pairs[:-1] << np.uint64(BITS) | codes[2:]
    return np.concatenate([codes[codes != 0], pairs[pairs != 0], triples[codes[1:-1] != 0]])


def ranked(grams: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent of ``grams``, most frequent first, ties to the smaller code."""
    kinds, counts = np.unique(grams, return_counts=True)
    return kinds[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """The ranked n-grams of each language, ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE):
        self.languages, self.size = sorted(profiles), size
        self._grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.uint64))
        self._ranks = np.full((len(self._grams) + 1, len(self.languages)), -1, dtype=np.int32)
        for k, language in enumerate(self.languages):
            self._ranks[np.searchsorted(self._grams, np.array(profiles[language], np.uint64)), k] = np.arange(len(profiles[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its nearness from 0 to 1; ``und`` and 0 where nothing can be compared."""
        own = ranked(ngrams(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self._grams, own)
        known = self._grams[np.minimum(at, len(self._grams) - 1)] == own
        ranks = self._ranks[np.where(known, at, len(self._grams))]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(docs: DataFrame, learn: Column, per_language: int = PER_LANGUAGE, size: int = PROFILE) -> Profiles:
    """Profiles from the rows of ``docs`` where ``learn`` holds and ``lang`` is not null.

    The rows are the first ``per_language`` of each language by the hash of ``doc_id``.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    picked = labelled.select("doc_id", "lang", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(16)).alias("part"))
    for group in (["lang", "part"], ["lang"]):  # in parts first, so that a language's last task sees few rows
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language).drop("nth")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang")), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for language in sorted(set(langs)):
                grams = np.concatenate([ngrams(t or "") for t, at in zip(texts, langs) if at == language])
                kinds, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(kinds), pa.string()), pa.array(kinds.view("i8")), pa.array(counts)], ["lang", "gram", "n"])

    totals = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for language, gram, _ in sorted(totals.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= size).collect(), key=lambda r: (r[0], r[2])):
        profiles.setdefault(language, []).append(gram)
    return Profiles(profiles, size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, in place of columns of these names.

    A text that is null or has no letter is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found, scores = zip(*map(profiles.predict, part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(scores)], [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def held_out(folds: int, fold: int) -> Column:
    """Whether a row is in the part of the documents that nothing is learned from; a null ``doc_id`` is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))
