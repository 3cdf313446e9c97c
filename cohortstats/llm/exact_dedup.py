"""Exact duplicate removal by Grace hashing.

A bucket of records goes through an open-addressing table that compares complete
contents.  Once the table holds ``budget`` bytes, contents that are new to it go
to spill files by the next bits of their hash, and each file is a bucket of its
own.  Contents that the table knows never spill, so a text that fills a third
of the rows costs one entry, and every pass settles a full table.

It runs twice: inside each task of the scan, and, for the one text that each
task keeps of a group, in the buckets that a shuffle by hash makes.  Copies
therefore reach the shuffle once per task, and the rows that are dropped follow
by the small key of their task's copy.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored
from cohortstats.llm.tokens import chunks

BUDGET = 48 << 20
FANOUT = 16

LOCAL = "doc_id long, copy_of long, sha256 string, leads boolean, text binary, newest long, copies long"
GLOBAL = "copy_of long, keep_id long, group_size long, wins boolean"


class ContentTable:
    """Open addressing with linear probing; equal means that all bytes are equal."""

    def __init__(self):
        self._slots: list[int] = [-1] * 1024
        self.entries: list[tuple[bytes, bytes, object]] = []
        self.bytes = 0

    def _slot(self, digest: bytes, content: bytes) -> int:
        slots, entries, mask = self._slots, self.entries, len(self._slots) - 1
        at = int.from_bytes(digest[:8], "little") & mask
        while (i := slots[at]) >= 0 and not (entries[i][0] == digest and entries[i][1] == content):
            at = (at + 1) & mask
        return at

    def find(self, digest: bytes, content: bytes):
        """The value kept for ``content``, or none."""
        i = self._slots[self._slot(digest, content)]
        return None if i < 0 else self.entries[i][2]

    def add(self, digest: bytes, content: bytes, value) -> None:
        if 2 * len(self.entries) >= len(self._slots):
            self._slots = [-1] * (2 * len(self._slots))
            for i, (d, c, _) in enumerate(self.entries):
                self._slots[self._slot(d, c)] = i
        self._slots[self._slot(digest, content)] = len(self.entries)
        self.entries.append((digest, content, value))
        self.bytes += len(content) + 200


def distinct_contents(records: Iterable[tuple[bytes, bytes, object]], merge, budget: int = BUDGET, level: int = 8) -> Iterator[tuple[bytes, bytes, object]]:
    """One ``(digest, content, value)`` for each content among ``records``.

    ``merge(kept, new)`` changes the kept value for a further copy.  ``level``
    is the byte of the digest that deals the next spill files.
    """
    table, files = ContentTable(), {}
    for digest, content, value in records:
        kept = table.find(digest, content)
        if kept is not None:
            merge(kept, value)
        elif table.bytes < budget:
            table.add(digest, content, value)
        else:
            part = digest[level % len(digest)] % FANOUT
            if part not in files:
                files[part] = tempfile.TemporaryFile()
            pickle.dump((digest, content, value), files[part], protocol=pickle.HIGHEST_PROTOCOL)
    yield from table.entries
    del table
    for part in list(files):
        with files.pop(part) as spilled:
            spilled.seek(0)
            yield from distinct_contents(_records(spilled), merge, budget, level + 1)


def _records(file) -> Iterator[tuple[bytes, bytes, object]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batches(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of at most 20,000 rows and about ``size`` bytes."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += sum(len(x) for x in row if isinstance(x, bytes))
        if held >= size or len(some) == 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names)
            some, held = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names)


def _within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the key of the first row of the task that has its text; that row carries the text."""
    base = TaskContext.get().partitionId() << 33

    def records():
        n = 0
        for batch in batches:
            for part in chunks(batch, "text"):
                for key, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    yield hashlib.sha256(text).digest(), text, [base + n, [key]]
                    n += 1

    def merge(kept, new):
        kept[1] += new[1]

    def rows():
        for digest, text, (copy_of, keys) in distinct_contents(records(), merge):
            newest = max((k for k in keys if k is not None), default=None)
            lead = keys.index(newest)
            yield keys[0], copy_of, digest.hex(), lead == 0, text, newest, len(keys)
            for i, key in enumerate(keys[1:], 1):
                yield key, copy_of, digest.hex(), i == lead, None, None, None

    names = [field.split()[0] for field in LOCAL.split(", ")]
    yield from _batches(rows(), names, [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary(), pa.int64(), pa.int64()])


def _across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each task's copy, the row that stays of its group and the group's size."""

    def records():
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("sha256", "text", "copy_of", "newest", "copies")]
            for sha256, text, copy_of, newest, copies in zip(*columns):
                yield bytes.fromhex(sha256), text, [[copy_of], copy_of, newest, copies]

    def merge(kept, new):
        kept[0] += new[0]
        if new[2] is not None and (kept[2] is None or (new[2], -new[1]) > (kept[2], -kept[1])):
            kept[1:3] = new[1:3]
        kept[3] += new[3]

    groups = (value for _, _, value in distinct_contents(records(), merge))
    rows = ((copy_of, keep, size, copy_of == winner) for copies, winner, keep, size in groups for copy_of in copies)
    names = [field.split()[0] for field in GLOBAL.split(", ")]
    yield from _batches(rows, names, [pa.int64(), pa.int64(), pa.int64(), pa.bool_()])


def exact_groups(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs`` (``doc_id``, ``text``), with the group of equal texts it is in.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the group, whose
    row stays), ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal
    when all their bytes are; a null text equals the empty one.  One row
    of each group is kept, also where rows repeat the kept ``doc_id``.  In a group
    whose ``doc_id`` are all null ``keep_id`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(_within_task, LOCAL), "task-copies")
    copies = rows.where(F.col("text").isNotNull()).select("sha256", "text", "copy_of", "newest", "copies")
    groups = copies.repartition("sha256").mapInArrow(_across_tasks, GLOBAL)
    return rows.drop("text", "newest", "copies").join(groups, "copy_of").select(
        "doc_id", "keep_id", "group_size", (F.col("leads") & F.col("wins")).alias("kept"), F.col("sha256").alias("text_sha256")
    )
