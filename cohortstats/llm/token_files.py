"""Token-id files that give up single documents.

A file holds one independent Zstandard frame per document, in ascending order
of ``doc_id``.  Behind the frames stand a skippable frame with the documents'
ids and the seek table of Zstandard's seekable format: each frame's compressed
and decompressed size and the low 32 bits of its XXH64.  ``zstd -d`` turns a
file into the plain ids; a reader of one document fetches the tables and one
frame.

Rows with a null or empty text hold the end id alone, repeated ``doc_id``
values keep a frame for each row, and a null ``doc_id`` stands before all others.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstats.llm.tokens import ID_BYTES, chunks, encode_rows, encoder

SEEK_MAGIC, SEEK_FRAME, INDEX_FRAME = 0x8F92EAB1, 0x184D2A5E, 0x184D2A50
WITH_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
NO_DOC = np.iinfo(np.int64).min  # stands for a null doc_id

MANIFEST = "part int, file string, docs long, tokens long, bytes long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def _check(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(sink, docs: Iterable[tuple[int | None, bytes]], level: int = 1) -> tuple[int, int, int]:
    """Write a whole file to ``sink``; give its documents, ids and bytes."""
    pack = zstandard.ZstdCompressor(level=level).compress
    keys, entries, size = [], [], 0
    for key, ids in docs:
        frame = pack(ids)
        sink.write(frame)
        keys.append(NO_DOC if key is None else key)
        entries.append((len(frame), len(ids), _check(ids)))
        size += len(frame)
    n, tokens = len(keys), sum(e[1] for e in entries) // ID_BYTES
    index = pack(np.asarray(keys, "<i8").tobytes())
    entries.append((HEADER.size + len(index), 0, _check(b"")))
    table = np.array(entries, ENTRY).tobytes()
    tail = HEADER.pack(INDEX_FRAME, len(index)) + index + HEADER.pack(SEEK_FRAME, len(table) + FOOTER.size) + table
    tail += FOOTER.pack(len(entries), WITH_CHECKSUMS, SEEK_MAGIC)
    sink.write(tail)
    return n, tokens, size + len(tail)


class TokenFile:
    """Reads documents from one file, which must be seekable."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        source.seek(end - FOOTER.size)
        count, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEK_MAGIC:
            raise ValueError("the file ends without a seek table")
        source.seek(end - FOOTER.size - count * ENTRY.itemsize)
        table = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self._entries = table[:-1]
        self._at = np.cumsum(np.concatenate([[0], table["packed"]]), dtype=np.int64)
        source.seek(int(self._at[-2]) + HEADER.size)
        index = zstandard.ZstdDecompressor().decompress(source.read(int(table["packed"][-1]) - HEADER.size))
        self.doc_ids = np.frombuffer(index, "<i8")
        #: The ids of all documents of the file before each document.
        self.starts = np.cumsum(self._entries["plain"], dtype=np.int64) // ID_BYTES - self._entries["plain"] // ID_BYTES

    def _frame(self, i: int) -> bytes:
        self._source.seek(int(self._at[i]))
        data = zstandard.ZstdDecompressor().decompress(self._source.read(int(self._entries["packed"][i])))
        if _check(data) != self._entries["check"][i]:
            raise ValueError(f"document {self.doc_ids[i]}: the ids do not match their checksum")
        return data

    def get(self, doc_id: int) -> list[bytes]:
        """The ids of each row of ``doc_id``; only its frames are read."""
        a, b = np.searchsorted(self.doc_ids, doc_id, "left"), np.searchsorted(self.doc_ids, doc_id, "right")
        return [self._frame(i) for i in range(a, b)]

    def __iter__(self) -> Iterator[tuple[int | None, int, bytes]]:
        for i, key in enumerate(self.doc_ids.tolist()):
            yield None if key == NO_DOC else key, int(self.starts[i]), self._frame(i)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into files under ``path`` and return the manifest, a row for each file.

    Each task writes one file under a name of its own.  The manifest holds the
    files of the tasks that Spark committed, so a task that ran twice counts once.
    """
    files, manifest = f"{path}/files", f"{path}/manifest"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for part in chunks(batch, "text"):
                    ids = encode_rows(encoder(tokenizer), part.column("text"), end_id)
                    yield from zip(part.column("doc_id").to_pylist(), map(np.ndarray.tobytes, ids))

        docs_of = rows()
        first = next(docs_of, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        system, folder = _open(files)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}", compression=None) as sink:
            counts = write_frames(sink, (x for some in ((first,), docs_of) for x in some))
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "file", "docs", "tokens", "bytes"), (part, name, *counts)))], _arrow(MANIFEST))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``ids`` of every document under ``path``."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    listed = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _open(f"{path}/files")
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{folder}/{row['file']}") as source:
                    some, size = [], 0
                    for key, start, ids in TokenFile(source):
                        some.append({"doc_id": key, "start": row["start"] + start, "ids": ids})
                        size += len(ids)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(some, _arrow(DOCUMENT))
                            some, size = [], 0
                    yield pa.RecordBatch.from_pylist(some, _arrow(DOCUMENT))

    return listed.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENT)


def read_document(path: str, file: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document of one file, without reading the others."""
    system, folder = _open(f"{path}/files")
    with system.open_input_file(f"{folder}/{file}") as source:
        return [np.frombuffer(ids, "<u4") for ids in TokenFile(source).get(doc_id)]


DOCUMENT = "doc_id long, start long, ids binary"


def _arrow(schema: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])
