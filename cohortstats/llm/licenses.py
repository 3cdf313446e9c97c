"""License scans by template markup.

A template is a license notice or a whole license text with optional and
replaceable regions (``license_templates`` explains the markup).  Each template
becomes an automaton over words, and a text has the license where the automaton
accepts: where the mandatory words stand in order, to the last one, with nothing
else between them.  So a license with a condition added or left out is not taken
for the original.  Short phrases are templates too and tell where a license is
named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.llm.license_templates import NOTICES, TEXTS
from cohortstats.llm.tokens import chunks

# Label and wording of the phrases that name a license.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Digits, letters and all bytes of characters beyond ASCII.
_IN_WORD = np.array([48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 for c in range(256)])
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass
class Automaton:
    """A nondeterministic automaton over words; state 0 is the start and the last state accepts."""

    label: str
    step: list[dict[bytes | None, int]] = field(default_factory=lambda: [{}])  # by word, or by any word (none)
    skip: list[set[int]] = field(default_factory=lambda: [set()])
    mandatory: set[bytes] = field(default_factory=set)

    def _state(self) -> int:
        self.step.append({})
        self.skip.append(set())
        return len(self.step) - 1

    def close(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skip[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return frozenset(seen)

    def matches(self, words: Sequence[bytes]) -> Iterator[int]:
        """The first word of each place where the template stands; of places that start together one counts."""
        start, final = self.close({0}), len(self.step) - 1
        first_words = {key for state in start for key in self.step[state]}
        for first, begin in enumerate(words):
            if begin not in first_words and None not in first_words:
                continue
            states, at = start, first
            while states and final not in states and at < len(words):
                reached = {s for state in states for key in (words[at], None) if (s := self.step[state].get(key)) is not None}
                states, at = self.close(reached), at + 1
            if final in states:
                yield first


def compile_template(label: str, markup: str) -> Automaton:
    """Compile a template; optional regions and alternatives may stand inside one another."""
    auto, at, opened = Automaton(label), 0, []

    def branch(start: int) -> int:
        state = auto._state()
        auto.skip[start].add(state)
        return state

    for part in re.findall(r"[\[\]()|]|\{\d+\}|[^\s\[\](){}|]+", markup):
        if part in "[(":
            opened.append((at, []))
            at = branch(at)
        elif part == "|":
            opened[-1][1].append(at)
            at = branch(opened[-1][0])
        elif part in "])":
            start, ends = opened.pop()
            at = branch(at)
            for end in ends + [start] * (part == "]"):
                auto.skip[end].add(at)
        elif part[0] == "{":
            skipped = [at]
            for _ in range(int(part[1:-1])):
                after = auto._state()
                auto.step[at][None] = after
                at = after
                skipped.append(at)
            for state in skipped[:-1]:
                auto.skip[state].add(at)
        else:
            word = part.encode()
            after = auto._state()
            auto.step[at][word] = after
            at = after
            if not opened:
                auto.mandatory.add(word)
    return auto


class Scanner:
    """Looks for phrases and templates in texts in UTF-8."""

    def __init__(self, phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str]] = (*NOTICES, *TEXTS)):
        self._phrases = [compile_template(*p) for p in phrases]
        self._templates = [compile_template(*t) for t in templates]
        # Every match holds the longest mandatory word of its template.
        self._needed = {max(a.mandatory, key=lambda w: (len(w), w)) for a in (*self._phrases, *self._templates)}

    def scan(self, text: bytes) -> tuple[list[tuple[str, int]], set[str]]:
        """The label and first word of each phrase in ``text``, and the labels of its templates."""
        text = text.lower()
        if not any(word in text for word in self._needed):
            return [], set()
        words = _WORDS.findall(text)
        present = set(words)
        named = [(a.label, at) for a in self._phrases if a.mandatory <= present for at in a.matches(words)]
        return named, {a.label for a in self._templates if a.mandatory <= present and any(True for _ in a.matches(words))}


def count_words(texts: pa.Array) -> np.ndarray:
    """The words of each of ``texts`` (binary, no nulls)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    inside = _IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    starts[first] = inside[first]
    total = np.concatenate([[0], np.cumsum(starts)])
    return np.diff(total[offsets - offsets[0]])


SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the licenses that its text names or quotes.

    ``n_base`` counts the phrases, ``first_word`` and ``last_word`` are the places
    of the first and last one, ``base_labels`` their labels, and ``labels`` those
    and the templates' labels.  ``score`` is 1 where a template accepts, 0.5 where
    only a phrase stands, else 0.  A null text counts as empty.
    """
    scanner = scanner or Scanner()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    named, quoted = scanner.scan(text)
                    places, base = [at for _, at in named], {label for label, _ in named}
                    ends = (min(places), max(places)) if places else (None, None)
                    rows.append((len(named), *ends, ",".join(sorted(base)), ",".join(sorted(base | quoted)), 1.0 if quoted else 0.5 if named else 0.0))
                kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
                found = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(count_words(part.column("text"))), *found], ["doc_id", *(f.split()[0] for f in SCAN.split(", "))])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(scan, f"doc_id long, {SCAN}")
