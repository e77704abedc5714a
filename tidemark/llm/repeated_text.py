"""Removal of repeated text: every byte inside a string of 200 bytes that stands somewhere else too.

Suffixes in sorted order bring equal strings together.  In a run of suffixes that
share 200 bytes, the nearest smaller position before or behind an entry is an
earlier copy, and the nearest larger one a later copy: these are the previous and
next factor arrays, cut off at the length that matters.

One suffix array cannot hold a corpus, so equal strings first meet in buckets.
Each window of 200 bytes has an anchor, the 40 bytes in it with the smallest hash,
which depend on nothing but the window.  Neighbouring windows with the same anchor
form a segment.  Equal windows have equal anchors, so

* a segment whose anchor stands nowhere else holds no repeated window;
* equal segments are kept as one string with its number of copies;
* an anchor with several different strings sends them to one suffix array.

An anchor with more than ``MAX_STRINGS`` different strings, such as the edge of a
passage that a large part of all documents quotes, would make one array too large:
its windows are counted by their hash over all tasks instead.

Texts count as UTF-8 bytes, null as empty; matches never cross documents; repeated
rows are copies of each other.  An empty table gives no rows, and columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import text_or_empty, written
from tidemark.tables import read_table

LENGTH = 200
ANCHOR = 40
MAX_STRINGS = 2000
STRINGS_PER_BUCKET = 10_000
BLOCK = 10
# Bytes of text that are cut into segments together; longer texts are cut in several steps.
BYTES_AT_ONCE = 1 << 20

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
DOCUMENT = ["doc_id", "text_hash"]


def power(factor: int, exponent: int) -> np.uint64:
    return np.uint64(pow(factor, exponent, 1 << 64))


def powers(factor: int, count: int) -> np.ndarray:
    """``factor`` to the powers from 0 to ``count - 1``, modulo 2**64."""
    factors = np.full(count, factor, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def hashes_of(values: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every ``length`` values in a row, joined from hashes of powers of two."""
    count = len(values) - length + 1
    total, done, part, size = np.zeros(count, dtype=np.uint64), 0, values, 1
    while done < length:
        if length & size:
            total = total * power(FACTOR, size) + part[done:done + count]
            done += size
        if done < length:
            part = part[:-size] * power(FACTOR, size) + part[size:]
            size *= 2
    return mixed(total)


def smallest_of(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` values in a row."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (length - size)], values[length - size:])


def segments(raw: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and content hash of each segment.

    ``text`` tells for every byte of ``raw`` which text it belongs to.
    """
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    values = BYTE_VALUES[raw]
    anchors = hashes_of(values, ANCHOR)
    places = np.uint64(2 * BYTES_AT_ONCE - 1)
    # Of equal hashes the leftmost wins, so a window has one anchor place.
    chosen = smallest_of(anchors & ~places | np.arange(len(anchors), dtype=np.uint64), LENGTH - ANCHOR + 1)
    whole = text[:len(chosen)] == text[LENGTH - 1:]
    parted = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:len(chosen)] != text[:len(chosen) - 1]) | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(parted)
    counts = np.diff(np.append(first, len(chosen)))
    first, counts = first[whole[first]], counts[whole[first]]
    # The hash of any stretch is the difference of two sums, shifted back to the stretch's beginning.
    up, down = powers(FACTOR, len(raw)), powers(INVERSE, len(raw))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values * up, out=sums[1:])
    content = (sums[first + counts + LENGTH - 1] - sums[first]) * down[first] + counts.astype(np.uint64)
    return first, counts, anchors[chosen[first] & places], mixed(content)


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of whole texts, or of overlapping parts of a long one, with each byte's text number and place."""
    some: list[int] = []
    for number, text in enumerate([*texts, None]):
        if some and (text is None or sum(len(texts[i]) for i in some) + len(text) > BYTES_AT_ONCE):
            sizes = [len(texts[i]) for i in some]
            place = np.arange(sum(sizes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield np.frombuffer(b"".join(texts[i] for i in some), dtype=np.uint8), np.repeat(some, sizes), place
            some = []
        if text is not None and len(text) > BYTES_AT_ONCE:
            for start in range(0, len(text) - LENGTH + 1, BYTES_AT_ONCE):
                part = np.frombuffer(text[start:start + BYTES_AT_ONCE + LENGTH - 1], dtype=np.uint8)
                yield part, np.full(len(part), number), start + np.arange(len(part))
        elif text is not None and len(text) >= LENGTH:
            some.append(number)


def segment_table(texts: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, n, anchor, content`` of all segments of ``texts(doc_id, text_hash, bytes)``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, text, place in pieces(batch.column(2).to_pylist()):
                first, counts, anchor, content = segments(raw, text)
                rows = pa.array(text[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[first], pa.int32()), pa.array(counts, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=[*DOCUMENT, "start", "n", "anchor", "content"])

    return texts.mapInArrow(found, "doc_id long, text_hash long, start int, n int, anchor long, content long")


def suffix_ranks(raw: np.ndarray) -> np.ndarray:
    """Rank of each suffix by its first 200 bytes; ``raw`` ends with that many spare bytes."""
    padded = np.concatenate([raw, np.zeros(LENGTH, np.uint8)])
    ranks = np.unique(np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(raw)].copy().view(">u8").ravel().astype(np.uint64), return_inverse=True)[1]
    size = 8
    while size < LENGTH:
        step = min(size, LENGTH - size)
        behind = np.concatenate([ranks[step:], np.zeros(step, ranks.dtype)])
        ranks = np.unique(ranks.astype(np.uint64) << np.uint64(32) | behind.astype(np.uint64), return_inverse=True)[1]
        size += step
    return ranks


def factor_matches(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """String number and place of every window, and whether an earlier and a later copy of it exists in ``strings``."""
    raw = np.frombuffer(b"".join(strings), dtype=np.uint8)
    sizes = np.array([len(string) for string in strings])
    number = np.repeat(np.arange(len(strings)), sizes)
    place = np.arange(len(raw)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(place + LENGTH <= np.repeat(sizes, sizes))
    ranks = suffix_ranks(raw)[starts]
    order = np.argsort(ranks, kind="stable")           # the suffix array; equal strings by position
    same = ranks[order][1:] == ranks[order][:-1]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = same                          # the previous smaller position shares 200 bytes
    later[order[:-1]] = same
    return number[starts], place[starts], earlier, later


def repeated_in_buckets(strings: DataFrame) -> DataFrame:
    """``anchor, content, places``: the windows of each string that other strings of its bucket hold too."""
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        number, place, earlier, later = factor_matches(table.column("bytes").to_pylist())
        hit = earlier | later
        counts = np.bincount(number[hit], minlength=table.num_rows)
        places = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(place[hit], pa.int32()))
        for batch in pa.table({"anchor": table.column("anchor"), "content": table.column("content"), "places": places}).to_batches():
            yield batch

    return strings.groupBy("bucket").applyInArrow(matched, "anchor long, content long, places array<int>")


def window_blocks(anchor: int, string: bytes) -> list[tuple[int, int, list[int]]]:
    """First place, core hash and window hashes of each block of a string's windows.

    A block holds up to ``BLOCK`` windows at fixed distances from the anchor; its
    core is what all of them share.
    """
    values = BYTE_VALUES[np.frombuffer(string, np.uint8)]
    hashes = hashes_of(values, LENGTH).view(np.int64)
    cores = hashes_of(values, LENGTH - BLOCK + 1).view(np.int64)
    at = int(np.flatnonzero(hashes_of(values, ANCHOR).view(np.int64) == anchor)[0])
    ends = [end for end in range(at % BLOCK, at + 1, BLOCK) if end - BLOCK + 1 < len(hashes)]
    return [(max(0, end - BLOCK + 1), int(cores[end]), hashes[max(0, end - BLOCK + 1):end + 1].tolist()) for end in ends]


def repeated_by_count(strings: DataFrame) -> DataFrame:
    """The same for strings of very frequent anchors, by counting window hashes.

    A window can stand elsewhere only if the core of its block does, so the few
    cores of a string are counted first.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("core", pa.int64()), ("windows", pa.list_(pa.int64()))]))
        for batch in batches:
            blocks = [[dict(zip(("first", "core", "windows"), block)) for block in window_blocks(anchor, string)]
                      for anchor, string in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(blocks, kind)], names=["anchor", "content", "blocks"])

    found = strings.select("anchor", "content", "bytes").mapInArrow(
        hashed, "anchor long, content long, blocks array<struct<first: int, core: long, windows: array<long>>>")
    blocks = written(found.select("anchor", "content", F.inline("blocks")), "frequent-blocks")
    cores = written(blocks.groupBy("core").count().where("count > 1").select("core"), "frequent-cores")
    windows = (blocks.join(cores, "core").select("anchor", "content", "first", F.posexplode("windows").alias("place", "window"))
               .withColumn("place", F.col("first") + F.col("place")))
    windows = written(windows, "frequent-windows")
    several = written(windows.groupBy("window").count().where("count > 1").select("window"), "frequent-copies")
    return windows.join(several, "window").groupBy("anchor", "content").agg(F.array_sort(F.collect_list("place")).alias("places"))


def string_table(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the segments ``wanted(doc_id, text_hash, start, n, anchor, content, strings)``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s["anchor"], s["content"], s["strings"], text[s["start"]:s["start"] + s["n"] + LENGTH - 1])
                    for text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["anchor", "content", "strings", "bytes"])

    lists = wanted.groupBy(*[F.col(name).alias(f"_{name}") for name in DOCUMENT]).agg(
        F.collect_list(F.struct("start", "n", "anchor", "content", "strings")).alias("found"))
    # Copies of a text would give the same strings again.
    joined = texts.join(lists, same_document(), "inner").select("bytes", "found")
    return joined.mapInArrow(cut, "anchor long, content long, strings long, bytes binary").dropDuplicates(["anchor", "content"])


def same_document():
    return F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans to remove, ``start`` and ``end`` in a list for each document that has any; they may overlap."""
    found = written(segment_table(texts), "segments")
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("all"), (F.min("content") != F.max("content")).alias("differ"))
    # Written first: a join with a table of its own, unlike one with an aggregate, can split a frequent anchor's rows.
    anchors = written(anchors.where("all > 1").drop("all"), "anchors")
    several = written(found.join(anchors, "anchor").select(*found.columns, "differ"), "shared-anchors")
    strings = several.where("differ").groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*DOCUMENT, "start", "n")).alias("first"))
    strings = written(strings, "anchor-strings")
    sizes = strings.groupBy("anchor").agg(F.count(F.lit(1)).alias("strings"))
    wanted = strings.join(sizes, "anchor").select("first.*", "anchor", "content", "strings")
    buckets = strings.count() // STRINGS_PER_BUCKET + 1
    cut = written(string_table(texts, wanted).withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets))), "strings")
    places = (repeated_in_buckets(cut.where(F.col("strings") <= MAX_STRINGS))
              .unionByName(repeated_by_count(cut.where(F.col("strings") > MAX_STRINGS))))
    partly = strings.where("copies = 1").select("anchor", "content").join(places, ["anchor", "content"]).where(F.size("places") > 0)
    whole = several.where("not differ").unionByName(
        several.join(strings.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(*several.columns))
    whole = whole.select(*DOCUMENT, F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))).alias("spans"))
    single = several.join(partly, ["anchor", "content"]).select(*DOCUMENT, F.transform("places", lambda place: F.struct(
        (F.col("start") + place).alias("start"), (F.col("start") + place + LENGTH).alias("end"))).alias("spans"))
    return whole.unionByName(single).groupBy(*DOCUMENT).agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, size, removed bytes and spans, and the bytes that stay."""
    text = text_or_empty()
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("bytes"))
    spans = repeated_spans(texts).withColumnsRenamed({name: f"_{name}" for name in DOCUMENT})

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [without(text, spans) for text, spans in zip(batch.column(1).to_pylist(), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, same_document(), "left").select("doc_id", "bytes", "spans")
            .mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def without(text: bytes, spans: pa.ListScalar) -> tuple[int, int, int, bytes]:
    """A text's size, the bytes and maximal runs that ``spans`` cover, and the bytes they leave."""
    if spans.values is None or not len(spans.values):
        return len(text), 0, 0, text
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(edges, spans.values.field("start").to_numpy(), 1)
    np.add.at(edges, spans.values.field("end").to_numpy(), -1)
    covered = np.cumsum(edges[:-1]) > 0
    runs = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
    return len(text), int(covered.sum()), runs, np.frombuffer(text, np.uint8)[~covered].tobytes()


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document of the ``documents`` table, and a digest of what stays."""
    kept = remove_repeated(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
