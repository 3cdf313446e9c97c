"""Mixing sources to target weights, in blocks of words.

Each source's documents stand one after the other and are cut into blocks of a
fixed number of words.  For each output shard a multinomial draw says how many
blocks every source gives.  The slots of a source are numbered over all shards,
and a pseudorandom permutation of the source's blocks says which block a slot
takes; a source that gives more than it has starts a further permutation.  So no
block comes a third time before all have come twice.  Documents stand by a hash of
their id and text, so the same seed gives the same mix wherever their rows lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE, LIMIT = 1.5, 2.0  # words of the mix for each word there is; times that a source may be taken
BLOCK, SHARDS, CHUNK_DOCS = 256, 64, 8192
LEAST_BLOCKS = 256  # blocks that a source is cut into, if it has as many words; shorter ones meet its target better
SLOTS = "source_no int, shard int, slot long, pass int, block long"


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, limit: float = LIMIT) -> list[float]:
    """Words to take from each source, by weight but at most ``limit`` times its size."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > limit * sizes[i]}
        for i in full or open_:
            out[i] = limit * sizes[i] if full else per_weight * weights[i]
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def draw(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws that end with every quota used up."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    counts = np.zeros((shards, len(quotas)), dtype=np.int64)
    for shard in range(shards):
        room = -(-int(left.sum()) // (shards - shard))
        while room:
            some = np.minimum(rng.multinomial(room, left / left.sum()), left)
            counts[shard] += some
            left -= some
            room -= int(some.sum())
    return counts


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The places of ``index`` in a pseudorandom permutation of 0 to ``size``: a Feistel network, walked until it lands inside."""
    half = max(1, math.ceil(math.log2(max(size, 2)) / 2))
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for step in range(4):
            mixed = (right + np.uint64((key * 4 + step) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= size
    return out.astype(np.int64)


def _slots(seed: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, shard, first, count, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                slot = np.arange(first, first + count)
                turn, place = np.divmod(slot, blocks)
                block = np.empty(count, dtype=np.int64)
                for t in np.unique(turn):
                    block[turn == t] = permuted(place[turn == t], blocks, (seed * 1_000_003 + source) * 64 + int(t))
                columns = [pa.array(np.full(count, source, "i4")), pa.array(np.full(count, shard, "i4")), pa.array(slot), pa.array(turn.astype("i4")), pa.array(block)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SLOTS.split(", ")])

    return fill


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """A row for each source with ``source_no``, ``docs``, ``source_size`` and ``target``.

    Sources stand by code point with null last and take ``weights`` in turn.
    The table of sources must fit the driver; it does not grow with the documents.
    """
    rows = sized.groupBy("source").agg(F.count(F.lit(1)), F.sum("size")).collect()
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[2] for r in rows]
    goals = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))])
    table = [(r[0], i, r[1], r[2], float(goal)) for i, (r, goal) in enumerate(zip(rows, goals))]
    return sized.sparkSession.createDataFrame(table, "source string, source_no int, docs long, source_size long, target double")


def mix(sized: DataFrame, sources: DataFrame, block: int = BLOCK, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix as runs of words: ``shard``, ``slot``, ``pass``, ``row``, ``start`` and ``words``.

    ``sized`` has ``row`` (unique), ``place``, ``source`` and ``size``; ``sources``
    comes from ``source_targets``.  Documents without words are in no block.  Rows
    with equal ``place`` should be equal documents.
    """
    spark = sized.sparkSession
    chunk = F.pmod("place", F.ceil(F.col("docs") / CHUNK_DOCS)).alias("chunk")
    wide = F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.col("source_size") / LEAST_BLOCKS))).cast("long").alias("wide")
    known = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).where("size > 0")
    within = Window.partitionBy("source_no", "chunk").orderBy("place", "row")
    placed = known.select("row", "place", "size", "source_no", wide, chunk).withColumn("end", F.sum("size").over(within))
    placed = stored(placed, "placed")

    lengths = placed.groupBy("source_no", "chunk").agg(F.ceil(F.max(F.col("end") / F.col("wide"))).alias("blocks"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(lengths.withColumn("first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0))), "chunks")
    start = F.col("end") - F.col("size")
    runs = placed.join(offsets, ["source_no", "chunk"]).withColumn("nth", F.explode(F.sequence(F.floor(start / F.col("wide")), F.floor((F.col("end") - 1) / F.col("wide")))))
    low, high = F.greatest(start, F.col("nth") * F.col("wide")), F.least(F.col("end"), (F.col("nth") + 1) * F.col("wide"))
    blocks = runs.select("source_no", (F.col("first") + F.col("nth")).alias("block"), "row", (low - start).alias("start"), (high - low).alias("words"))

    held = {r[0]: r[1] for r in offsets.groupBy("source_no").agg(F.sum("blocks")).collect()}  # a row for each source
    goals = {r.source_no: r.target / r.source_size for r in sources.collect() if r.source_no in held}
    order = sorted(held)
    quotas = np.array([min(int(LIMIT) * held[i], round(goals[i] * held[i])) for i in order], dtype=np.int64)
    counts = draw(quotas, shards, seed) if quotas.sum() else np.zeros((0, len(order)), dtype=np.int64)
    firsts = counts.cumsum(axis=0) - counts
    plan = [(i, shard, int(firsts[shard, k]), int(counts[shard, k]), held[i]) for shard in range(len(counts)) for k, i in enumerate(order) if counts[shard, k]]
    spans = spark.createDataFrame(plan, "source_no int, shard int, first long, count long, blocks long")
    step = 1 << 16
    spans = spans.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(step))))
    spans = spans.select("source_no", "shard", (F.col("first") + F.col("at")).alias("first"), F.least(F.col("count") - F.col("at"), F.lit(step)).alias("count"), "blocks")
    slots = spans.repartition("source_no", "shard", "first").mapInArrow(_slots(seed), SLOTS)
    # Both sides grow with the documents; Spark cannot tell how many slots the few spans make.
    return slots.hint("merge").join(blocks, ["source_no", "block"]).select("shard", "slot", "pass", "row", "start", "words")


def sized_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``docs`` (with ``doc_id``) with a unique ``row``, a ``place`` that hashes id and text, and the ``size`` in words (null text: 0), as a stored table."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("place"), "source", size, *columns), "sized")


def mix_totals(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``source``): its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
    sized = sized_rows(docs, "doc_id")
    sources = source_targets(sized)
    taken = mix(sized, sources).groupBy("row").agg(F.sum("words").alias("taken"))
    named = sized.join(taken, "row", "left").join(F.broadcast(sources), sized.source.eqNullSafe(sources.source))
    return named.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row with the columns of ``docs`` for each document and pass that takes words of it.

    A document taken whole keeps its text.  Of others the taken runs of words
    remain, joined by single spaces, and ``n_chars`` follows.
    """
    # Further columns travel in one struct, so that their names meet none of the mix's own.
    sized = sized_rows(docs, "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("given"))
    runs = mix(sized, source_targets(sized)).groupBy("row", "pass").agg(F.array_sort(F.collect_list(F.struct("start", "words"))).alias("runs"), F.sum("words").alias("taken"))
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    parts = F.transform("runs", lambda r: F.array_join(F.slice(F.col("all"), (r["start"] + 1).cast("int"), r["words"].cast("int")), " "))
    taken = sized.join(runs, "row").withColumn("all", F.when(F.col("taken") < F.col("size"), words))
    text = F.when(F.col("all").isNull(), F.col("text")).otherwise(F.array_join(parts, " "))
    made = taken.select(text.alias("text"), "given")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return made.select(*(new.get(c, F.col("given")[c]).alias(c) for c in docs.columns))
