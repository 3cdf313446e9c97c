"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Word-level tokenizers drop white space and never join two words, so the ids of
a text are the ids of its words one after the other.  ``TextEncoder`` uses
this: it finds the distinct words of an Arrow batch, lets the library encode
each word it has not met before, and puts the ids of the texts together with
array operations.  For a tokenizer without that property it encodes whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4
# Bytes of text that are encoded at once; it bounds a task's memory.
CHUNK_BYTES = 4 << 20


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or else the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _as_bytes(ids: Iterable[int]) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


class _WordIds(dict):
    """The ids of words, in bytes; a word that is not there yet is encoded by the library."""

    def __init__(self, tokenizer):
        self._full = tokenizer
        self._model = tokenizer.model
        self._chars = _ByteChars(tokenizer)

    def __missing__(self, word: str) -> bytes:
        plain = word if word.isascii() else self._full.normalizer.normalize_str(word)
        core, mark = (plain[:-1], plain[-1]) if plain[-1:] in (",", ".") else (plain, "")
        if not core.isalpha():
            ids = _as_bytes(self._full.encode(word, add_special_tokens=False).ids)
        elif core != word:
            ids = self[core] + (self[mark] if mark else b"")
        else:  # one run of letters: nothing is left to split
            ids = _as_bytes([t.id for t in self._model.tokenize("".join(map(self._chars.__getitem__, core)))])
        self[word] = ids
        return ids


class _ByteChars(dict):
    """The form in which the tokenizer's vocabulary spells a character."""

    def __init__(self, tokenizer):
        self._spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, char: str) -> str:
        self[char] = "".join(piece for piece, _ in self._spell(char))
        return self[char]


class TextEncoder:
    """Encodes Arrow columns of texts with one tokenizer file.

    ``remember`` bounds the words whose ids are kept; past it the table starts
    afresh, so memory stays bounded whatever the texts hold.
    """

    def __init__(self, path: str, remember: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(path)
        self._special = [t.content for t in self._full.get_added_tokens_decoder().values()]
        self._remember = remember
        self._known = _WordIds(self._full)
        self._by_word = self._words_stand_alone()

    def _words_stand_alone(self) -> bool:
        probe = "one, two\n three's\t four-5. été\r\n ."
        whole = _as_bytes(self._full.encode(probe, add_special_tokens=False).ids)
        upper = _as_bytes(self._full.encode(probe.upper(), add_special_tokens=False).ids)
        try:
            return whole == upper == b"".join(self._known[w] for w in probe.split())
        except Exception:  # a tokenizer without a normalizer or pre-tokenizer step
            return False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where each text's ids begin and end.

        A null or empty text has no ids.
        """
        texts = pc.fill_null(texts, "")
        if not self._by_word or any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self._special):
            each = [e.ids for e in self._full.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            ends = np.cumsum([0, *map(len, each)])
            return np.fromiter((i for ids in each for i in ids), "<u4", ends[-1]), ends
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        if len(self._known) > self._remember:
            self._known.clear()
        per_word = list(map(self._known.__getitem__, coded.dictionary.to_pylist()))
        pool = np.frombuffer(b"".join(per_word), "<u4")
        sizes = np.fromiter(map(len, per_word), np.int32, len(per_word)) // ID_BYTES
        first = np.cumsum(sizes, dtype=np.int32) - sizes
        word = coded.indices.to_numpy(zero_copy_only=False)
        size = sizes[word]
        ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        place = np.repeat(first[word] - ends[:-1].astype(np.int32), size)
        place += np.arange(len(place), dtype=np.int32)
        offsets = words.offsets.to_numpy()
        return pool[place], ends[offsets - offsets[0]]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file, kept from task to task."""
    return TextEncoder(path)


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``size`` bytes."""
    if not batch.num_rows:
        return
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(total // size)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


def encode_rows(encoder: TextEncoder, texts: pa.Array, end_id: int | None = None) -> Iterator[np.ndarray]:
    """Each text's ids in turn, followed by ``end_id`` if there is one."""
    ids, ends = encoder.encode(texts)
    tail = np.array([] if end_id is None else [end_id], "<u4")
    for a, b in zip(ends[:-1], ends[1:]):
        yield np.concatenate([ids[a:b], tail])
