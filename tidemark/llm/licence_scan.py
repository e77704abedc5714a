"""Licence scan: finds licence names and notices in texts with a suffix automaton of their words.

The automaton holds every run of words of every template.  A text streams through
it word by word; the automaton always knows the longest run that ends there and
occurs in some template (the matching statistics).  Runs of ``MIN_RUN`` words or
more are chained: those that follow each other in the text and in a template
cover a span of it, whatever was changed, added or left out in between.  A notice
counts if ``MIN_COVERED`` of its words are covered, a name only as a whole.

Words are runs of digits, a-z and everything beyond ASCII, with A-Z in lower
case.  Null and empty texts have no words and no spans.  Long texts are cut into
words piece by piece, and the automaton goes on from one piece to the next.
Rows are scanned one by one, whether they repeat or not.  An empty table gives no
rows; columns other than those asked for are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.licence_templates import FURTHER_NAMES, NAMES, NOTICES
from tidemark.tables import read_table

MIN_RUN = 5
MIN_COVERED = 0.4
# Words of the text between two runs of one span.
MAX_GAP = 20
# Bytes of a text that are cut into words together.
BYTES_AT_ONCE = 1 << 20

WORD_BYTES = set(string.digits + string.ascii_lowercase) | {chr(byte) for byte in range(0x80, 0x100)}
AS_WORDS = bytes(ord(c) if (c := chr(byte).lower() if byte < 0x80 else chr(byte)) in WORD_BYTES else 0x20 for byte in range(256))


@dataclass(frozen=True)
class Template:
    label: str
    words: list[bytes]
    is_name: bool
    in_base: bool       # one of ``NAMES``


class Span(NamedTuple):
    """Words ``first_word`` to ``last_word`` of a text that hold a template, and the share of it that they cover."""

    label: str
    is_name: bool
    in_base: bool
    first_word: int
    last_word: int
    covered: float


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    spaced, at = text.translate(AS_WORDS), 0
    while at < len(spaced):
        end = spaced.find(b" ", at + BYTES_AT_ONCE)
        end = len(spaced) if end < 0 else end
        yield spaced[at:end].split()
        at = end


def licence_templates() -> list[Template]:
    def template(label: str, text: str, is_name: bool, in_base: bool = False) -> Template:
        return Template(label, [word for piece in pieces(text.encode()) for word in piece], is_name, in_base)

    return [*[template(label, name, True, True) for name, label in NAMES.items()],
            *[template(label, name, True) for name, label in FURTHER_NAMES.items()],
            *[template(label, notice, False) for label, notice in NOTICES.items()]]


class SuffixAutomaton:
    """All runs of words of the templates; a state stands for runs that end at the same places of them."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.edges: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        ends: dict[int, list[tuple[int, int]]] = {}
        for number, template in enumerate(templates):
            last = 0
            for place, word in enumerate(template.words):
                last = self.extend(last, word)
                ends.setdefault(last, []).append((number, place))
        # A run also ends where longer runs with it at their end do; longer ones are told first.
        for state in sorted(range(1, len(self.links)), key=lambda state: -self.lengths[state]):
            ends.setdefault(self.links[state], []).extend(ends.get(state, []))
        self.ends = [sorted(set(ends.get(state, []))) for state in range(len(self.links))]
        # The names that end wherever a run of each state does.
        self.names: list[list[int]] = [[] for _ in self.links]
        for number, template in enumerate(templates):
            if template.is_name:
                state = 0
                for word in template.words:
                    state = self.edges[state][word]
                self.names[state].append(number)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            self.names[state] = self.names[state] + self.names[self.links[state]]

    def extend(self, last: int, word: bytes) -> int:
        """Add ``word`` behind the run of ``last``; return the state of the longer run."""
        known = self.edges[last].get(word)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self.split(last, word, known)
        new = self.add_state(self.lengths[last] + 1, {}, 0)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new
            last = self.links[last]
        if last >= 0:
            known = self.edges[last][word]
            self.links[new] = known if self.lengths[known] == self.lengths[last] + 1 else self.split(last, word, known)
        return new

    def split(self, last: int, word: bytes, known: int) -> int:
        """Part the runs of ``known`` that end in more places now from its longer ones."""
        shorter = self.add_state(self.lengths[last] + 1, dict(self.edges[known]), self.links[known])
        self.links[known] = shorter
        while last >= 0 and self.edges[last].get(word) == known:
            self.edges[last][word] = shorter
            last = self.links[last]
        return shorter

    def add_state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def scan(self, text: bytes) -> tuple[int, list[Span]]:
        """The number of words of a text and its spans, in order."""
        edges, links, lengths, names = self.edges, self.links, self.lengths, self.names
        first_edges = edges[0]
        chains, spans = Chains(self.templates), []
        state = run = count = 0
        for words in pieces(text):
            for place, word in enumerate(words, count):
                if not state and word not in first_edges:
                    continue
                following = edges[state].get(word)
                if following is None:
                    if run >= MIN_RUN:
                        chains.add(place - run, place - 1, self.ends[state])
                    while state and word not in edges[state]:
                        state = links[state]
                    run, following = lengths[state], edges[state].get(word)
                    if following is None:
                        continue
                state, run = following, run + 1
                for number in names[state]:
                    template = self.templates[number]
                    if run >= len(template.words):
                        spans.append(Span(template.label, True, template.in_base, place - len(template.words) + 1, place, 1.0))
            count += len(words)
        if run >= MIN_RUN:
            chains.add(count - run, count - 1, self.ends[state])
        return count, sorted([*spans, *chains.finish()], key=lambda span: (span.first_word, span.last_word, span.label))


class Chains:
    """Joins runs, which come in the order of the text, into spans of the notices they belong to."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.open: dict[int, tuple[int, int, int, int]] = {}    # by template: first and last word, last place in it, words covered
        self.spans: list[Span] = []

    def add(self, first: int, last: int, ends: list[tuple[int, int]]) -> None:
        """A run of the text and every place, in order, where it ends in a template."""
        length = last - first + 1
        places: dict[int, list[int]] = {}
        for number, end in ends:
            if not self.templates[number].is_name:
                places.setdefault(number, []).append(end)
        for number, options in places.items():
            if number in self.open:
                begin, until, reached, covered = self.open[number]
                onward = [end for end in options if end > reached]
                if onward and first - until <= MAX_GAP:
                    self.open[number] = (begin, last, onward[0], covered + min(length, onward[0] - reached))
                    continue
                if first <= until:      # the end of the run before, which also occurs elsewhere in the template
                    continue
                self.close(number)
            self.open[number] = (first, last, options[0], length)

    def close(self, number: int) -> None:
        if number in self.open:
            first, last, _, covered = self.open.pop(number)
            share = covered / len(self.templates[number].words)
            if share >= MIN_COVERED:
                self.spans.append(Span(self.templates[number].label, False, False, first, last, share))

    def finish(self) -> list[Span]:
        for number in list(self.open):
            self.close(number)
        return self.spans


SPANS = "array<struct<label string, is_name boolean, in_base boolean, first_word long, last_word long, covered double>>"
ARROW_SPANS = pa.list_(pa.struct([("label", pa.string()), ("is_name", pa.bool_()), ("in_base", pa.bool_()),
                                  ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))


def find_licences(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep``, the number of words and the licence ``spans`` of every row's text."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(licence_templates())
        for batch in batches:
            found = [automaton.scan(text.as_py() or b"") for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([count for count, _ in found], pa.int64()),
                 pa.array([[span._asdict() for span in spans] for _, spans in found], ARROW_SPANS)], names=[*keep, "n_words", "spans"])

    rows = docs.select(*keep, F.col("text").cast("binary").alias("_bytes"))
    schema = rows.drop("_bytes").withColumns({"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast(SPANS)}).schema
    return rows.mapInArrow(scanned, schema)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document of the ``documents`` table: places of the plain names, labels, and the best covered share."""
    base = F.filter("spans", lambda span: span["in_base"])
    starts = F.transform(base, lambda span: span["first_word"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    return find_licences(read_table(spark, folder, "documents"), "doc_id").select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["covered"])), F.lit(0.0)).alias("score"))
