"""Near-duplicate groups by SimHash fingerprints.

Texts get a 64-bit fingerprint of their word shingles.  The distinct
fingerprints are dealt into tiles by the population counts of their parts.  Two
fingerprints differ in at least as many bits as those counts differ, so only
tiles whose counts differ by at most the radius meet.  Tiles that meet are
compared in full with exclusive-or and bit counts: no link is missed.  A pair of
tiles reports a star for each linked set in it, never all pairs, and connected
components over the stars give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.llm.components import components
from cohortstats.llm.stored import stored
from cohortstats.llm.tokens import chunks

SEED = 42
PARTS, PART_BITS = 4, 16
TILE = 2048


def fingerprint(text: bytes, width: int = 3) -> int:
    """The bits that are set in over half the hashes of the text's shingles of ``width`` words.

    A-Z are lower-cased and words end at ASCII white space.  With fewer words the
    whole sequence is the one shingle; with none the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    return int(np.packbits(2 * bit_totals(hashes) > len(hashes), bitorder="little").view("<u8")[0])


def bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each of the 64 bits set."""
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # Eight one-byte counters add up in one integer as long as there are at most 255 rows.
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        total += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return total


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's bits as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                prints = [fingerprint(t, width) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(prints, "u8").view("i8"))], ["doc_id", "print"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(hashed, "doc_id long, print long")


def stars(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to ``size``, the smallest node that the pairs link them to."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[first], root[second])
        new = root.copy()
        np.minimum.at(new, first, least)
        np.minimum.at(new, second, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            left, right = batch.column("here"), batch.column("there")
            for i in range(batch.num_rows):
                a, b = (x[i].values.to_numpy().view("u8") for x in (left, right))
                near = np.bitwise_count(a[:, None] ^ b) <= radius
                x, y = np.nonzero(near)
                if len(x):
                    both = np.concatenate([a, b]).view("i8")
                    root = stars(x, y + len(a), len(both))
                    linked = both != both[root]
                    found.append((both[linked], both[root][linked]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["print", "other"])

    return compare


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges that join all of the distinct ``print`` values at most ``radius`` bits apart, directly or in steps."""
    counts = [F.bit_count(F.shiftrightunsigned("print", PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1))) for i in range(PARTS)]
    cell = sum((c * F.lit(32**i) for i, c in enumerate(counts)), F.lit(0)).cast("int").alias("cell")
    celled = prints.select("print", cell)
    # At most 17 ** 4 cells exist, so this table has a fixed bound.
    parts = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("print"), F.col("tiles")).alias("tile")
    tiles = stored(
        celled.join(F.broadcast(parts), "cell").select("cell", tile, "print").groupBy("cell", "tile").agg(F.collect_list("print").alias("prints")),
        "tiles",
    )
    steps = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius]
    shifts = sorted(s for s in (sum(x * 32**i for i, x in enumerate(d)) for d in steps) if s >= 0)
    here = tiles.select(F.explode(F.array(*[F.col("cell") + s for s in shifts])).alias("meets"), F.col("cell").alias("from"), F.col("tile").alias("nth"), F.col("prints").alias("here"))
    there = tiles.withColumnRenamed("prints", "there")
    met = here.join(there, here.meets == there.cell).where("from <> cell or nth <= tile").select("here", "there")
    return met.mapInArrow(_compare(radius), "print long, other long")


def near_groups(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """A row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints at most ``radius`` bits apart are linked, and ``component_id``
    is the smallest ``doc_id`` that links reach.  Null and empty texts share the
    fingerprint zero.  Null ``doc_id`` values do not count for the smallest one.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    rooted = stored(rooted, "rooted-fingerprints")
    smallest = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "smallest")
    groups = stored(rooted.join(smallest, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
