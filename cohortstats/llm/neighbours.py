"""Approximate nearest neighbours on a graph that NN-descent improves.

Every distinct vector is a node that lists its nearest known others.  The first
lists come from blocks of vectors that share one of their nearest pivots.
Each round then joins the lists: the neighbours of a node, both ways, are
compared with one another, and each learns of those that are nearer than what
it lists.

The larger a graph, the more nodes a query must keep on its way to find its nearest
ones.  So the vectors are dealt into shards of a fixed size, each with a graph of its
own that fits a task, and every query walks all of them greedily.  What a walk finds
does not depend on the size of the table then, and it scores no vector twice.

Equal vectors are one node, so a vector that fills a third of the table costs no
more than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored
from cohortstats.llm.vectors import best, brought_together, finite, meetings, of_one_length

DEGREE = 20  # neighbours that a node lists
REVERSE = 20  # nodes that list it which take part in a round, drawn anew each time
PER_PIVOT = 256  # vectors of a shard for each pivot
NEAR_PIVOTS, BLOCK = 6, 2048  # pivots in whose blocks a vector is, and vectors in a block at most, about
ROUNDS = 2
OFFERS = 8  # of the vectors compared at a node, those that each one learns of
SHARD = 1 << 14  # vectors of a graph, about
BEAM = 200  # nodes that a query keeps while it walks
STARTS, STEP = 64, 6  # nodes of a graph from whose nearest a walk starts, and nodes that it follows at a time

LINK = "node long, other long, apart double"


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squares(vectors: np.ndarray) -> np.ndarray:
    """Squared distances between all rows; a row is infinitely far from itself."""
    length = np.einsum("ij,ij->i", vectors, vectors)
    apart = np.maximum(length[:, None] + length - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(apart, np.inf)
    return apart


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each ``key``, from batches in which equal keys stand together."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(int(a), int(b - a))
        rest = batch.slice(int(cuts[-1]))
    if rest is not None:
        yield rest


def _links(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int = 200_000) -> Iterator[pa.RecordBatch]:
    some, held = [], 0
    for part in found:
        some.append(part)
        held += len(part[0])
        if held > size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*some)], ["node", "other", "apart"])
            some, held = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*some)], ["node", "other", "apart"])


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest others of each vector within its block."""

    def found():
        for block in _groups(batches, "block"):
            nodes, apart = block.column("node").to_numpy(), _squares(_matrix(block.column("vector")))
            best = np.argsort(apart, axis=1)[:, : min(DEGREE, len(nodes) - 1)]
            yield np.repeat(nodes, best.shape[1]), nodes[best].ravel(), np.take_along_axis(apart, best, 1).ravel().astype("f8")

    yield from _links(found())


def _among_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the vectors that meet at a node, the nearest others that beat what they list."""

    def found():
        for group in _groups(batches, "at"):
            nodes, apart = group.column("node").to_numpy(), _squares(_matrix(group.column("vector")))
            best = np.argsort(apart, axis=1)[:, : min(OFFERS, len(nodes) - 1)]
            near = np.take_along_axis(apart, best, 1)
            row, column = np.nonzero(near < group.column("worst").to_numpy()[:, None])
            yield nodes[row], nodes[best[row, column]], near[row, column].astype("f8")

    yield from _links(found())


def _lists(links: DataFrame) -> DataFrame:
    """``node``, its nearest ``others`` and ``worst``, the squared distance of the last."""
    near = F.slice(F.array_sort(F.collect_set(F.struct("apart", "other"))), 1, DEGREE).alias("near")
    listed = links.groupBy("node").agg(near)
    worst = F.when(F.size("near") < DEGREE, F.lit(float("inf"))).otherwise(F.element_at("near", -1)["apart"])
    return listed.select("node", "near", worst.alias("worst"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Each node once for each of its nearest pivots, with the block of its shard that it is in there.

    Pivots are a sample of the nodes, the same for all shards.  Blocks of more than ``BLOCK`` vectors are
    dealt into several; the rounds that follow join what this parts.
    """
    wanted = min(nodes.count(), SHARD) // PER_PIVOT + 1
    pivots = np.array([r[0] for r in nodes.orderBy(F.xxhash64("node")).select("vector").limit(wanted).collect()], dtype="f4")
    near = min(NEAR_PIVOTS, len(pivots))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = (pivots**2).sum(axis=1) - 2 * _matrix(batch.column("vector")) @ pivots.T
                for pivot in np.argpartition(apart, near - 1, axis=1)[:, :near].T:
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype("i8"))], ["node", "vector", "shard", "pivot"])

    coded = stored(nodes.select("node", "vector", "shard").mapInArrow(code, "node long, vector array<float>, shard long, pivot long"), "coded")
    parts = coded.groupBy("shard", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return coded.join(parts, ["shard", "pivot"]).select("node", "vector", F.xxhash64("shard", "pivot", part).alias("block"))


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """For each row of ``nodes`` (``node``, ``vector``, ``shard``) its nearest known others in its shard, as ``node``, ``near`` and ``worst``."""
    blocks = _blocks(nodes).repartition("block").sortWithinPartitions("block")
    graph = stored(_lists(blocks.mapInArrow(_in_blocks, LINK)), "graph")
    for turn in range(rounds):
        links = graph.select("node", F.explode("near").alias("near")).select("node", F.col("near.other").alias("other"), F.col("near.apart").alias("apart"))
        drawn = F.row_number().over(Window.partitionBy("other").orderBy(F.xxhash64("node", F.lit(turn)), "node"))
        back = links.select("node", "other", drawn.alias("nth")).where(F.col("nth") <= REVERSE).select(F.col("other").alias("at"), "node")
        meet = links.select(F.col("node").alias("at"), F.col("other").alias("node")).union(back).distinct()
        known = nodes.join(graph.select("node", "worst"), "node")
        met = meet.join(known, "node").repartition("at").sortWithinPartitions("at")
        learned = met.select("at", "node", "vector", "worst").mapInArrow(_among_neighbours, LINK)
        graph = stored(_lists(links.union(learned)), "graph")
    return graph


def adjacency(nodes: np.ndarray, near: pa.ListArray) -> np.ndarray:
    """A row of places for each of ``nodes`` (rising ids): those that it lists, and as many that list it; -1 where there are none."""
    place = np.searchsorted(nodes, near.flatten().to_numpy())
    of = np.repeat(np.arange(len(nodes)), np.diff(near.offsets.to_numpy()))
    sides = []
    for here, there in ((of, place), (place, of)):
        order = np.argsort(here, kind="stable")
        here, there = here[order], there[order]
        nth = np.arange(len(here)) - np.searchsorted(here, here)
        side = np.full((len(nodes), DEGREE), -1)
        side[here[nth < DEGREE], nth[nth < DEGREE]] = there[nth < DEGREE]
        sides.append(side)
    return np.hstack(sides)


def walk(vectors: np.ndarray, beside: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The places of up to ``beam`` near ``vectors`` for each query, the nearest first, -1 where fewer were met.

    All queries take each step together: they follow the nearest nodes that they have not
    followed yet, until none of the nodes that they keep is left.
    """
    count, row = len(queries), np.arange(len(queries))[:, None]
    length = np.einsum("ij,ij->i", vectors, vectors)
    met = np.zeros((count, len(vectors) + 1), dtype=bool)
    met[:, -1] = True  # where a list has no further node

    def apart(places: np.ndarray) -> np.ndarray:
        """Squared distances less the query's own length; infinite for those met before."""
        found = length[places] - 2 * np.einsum("ijk,ik->ij", vectors[places], queries)
        return np.where(met[row, places], np.inf, found)

    starts = np.unique(np.linspace(0, len(vectors) - 1, STARTS).astype(int))
    kept = np.broadcast_to(starts, (count, len(starts)))
    far = apart(kept)
    met[row, kept] = True
    followed = np.zeros(kept.shape, dtype=bool)
    while True:
        best = np.argsort(far, axis=1)[:, :beam]
        kept, far, followed = (np.take_along_axis(x, best, 1) for x in (kept, far, followed))
        open_ = ~followed & np.isfinite(far)
        if not open_.any():
            return np.where(np.isfinite(far), kept, -1)
        next_ = open_ & (np.cumsum(open_, axis=1) <= STEP)
        followed = followed | next_
        turn = np.argsort(~next_, axis=1, kind="stable")[:, :STEP]
        lists = beside[np.take_along_axis(kept, turn, 1)]
        new = np.sort(np.where(np.take_along_axis(next_, turn, 1)[:, :, None], lists, -1).reshape(count, -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        distance = np.where(new < 0, np.inf, apart(new))
        met[row, new] = True
        kept, far, followed = np.hstack([kept, new]), np.hstack([far, distance]), np.hstack([followed, np.zeros(new.shape, dtype=bool)])


def _search(k: int, beam: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for rows, queries in meetings(batches):
            if graph is None or graph[0] is not rows:
                order = rows.column("node").to_numpy().argsort()
                sorted_ = rows.take(pa.array(order))
                nodes = sorted_.column("node").to_numpy()
                graph = rows, nodes, _matrix(sorted_.column("vector")), adjacency(nodes, sorted_.column("near"))
            _, nodes, vectors, beside = graph
            wanted = _matrix(queries.column("vector"))
            found = walk(vectors, beside, wanted, beam)[:, : 2 * k]  # more than k, as their order may change in double precision
            exact = np.sqrt(((vectors[found].astype("f8") - wanted[:, None].astype("f8")) ** 2).sum(axis=2))
            i, j = np.nonzero(found >= 0)
            top = best(i, nodes[found[i, j]], -exact[i, j], k)
            i, j = i[top], j[top]
            yield pa.RecordBatch.from_arrays([queries.column("query").take(pa.array(i)), pa.array(nodes[found[i, j]]), pa.array(exact[i, j])], ["query", "node", "apart"])

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``vectors`` (``vec_id``, ``embedding``) where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    Euclidean distance; ties go to the smaller ``vec_id``.  Rows whose vector is
    null, zero or not finite take no part, nor do those of another length than most
    or without a ``vec_id``.
    Rows that repeat a ``vec_id`` and its vector count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = of_one_length(rows.where(F.col("vec_id").isNotNull() & usable("vector")), "vector")
    # Of equal vectors no query needs more than the k + 1 smallest ids.
    order = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = stored(rows.select("vec_id", "vector", order.alias("nth")).where(F.col("nth") <= k + 1).distinct(), "members")
    distinct = members.where("nth = 1").select(F.col("vec_id").alias("node"), "vector")
    shards = -(-distinct.count() // SHARD)
    nodes = stored(distinct.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(max(shards, 1)))), "nodes")
    graph = neighbour_graph(nodes).select("node", F.transform("near", lambda n: n["other"]).alias("near"))

    nowhere = F.array().cast("array<long>")
    linked = nodes.join(graph, "node", "left").select(F.col("shard").alias("block"), "node", "vector", F.coalesce("near", nowhere).alias("near"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("block")
    asked = rows.where("asks").select(F.col("vec_id").alias("query"), "vector").distinct()
    visits = asked.select(everywhere, "query", "vector") if shards else asked.select(F.lit(0).cast("long").alias("block"), "query", "vector")
    found = brought_together(linked, visits, shards).mapInArrow(_search(k + 1, max(beam, 2 * k + 2)), "query long, node long, apart double")
    named = members.join(nodes, "vector").select("node", "vec_id")
    near = found.join(named, "node").where("vec_id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("apart", "vec_id"))
    ranked = near.select(F.col("query").alias("query_id"), rank.alias("rank"), "vec_id", F.col("apart").alias("score"))
    return ranked.where(F.col("rank") <= k)
