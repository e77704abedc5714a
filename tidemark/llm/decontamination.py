"""Benchmark decontamination by templates: finds benchmark questions in documents, re-parameterised ones too.

Texts become templates: numbers, names and units turn into typed placeholders,
case and punctuation go.  Five template words in a row form a window; one of
hardly anything but placeholders would fit every row of numbers, so it keeps its
own words.  Windows of
documents and benchmark items are joined on their hash; a hit says where in the
item and in the document the window stands.  Hits of one item with the same
offset belong to one copy of it, and that copy counts only if its slots are
consistent: wherever the item repeats a value, the document repeats its own.
An item's first word is a plain word there, but may look like a name or unit in a
document, as in "12) In which year"; so documents' windows are also looked up
with such a first word as a plain one.

A document is contaminated by an item if consistent copies hold 80 percent of the
item's windows, or at least ``MIN_RUN`` windows at one offset, which is a long
passage of it.  Items of fewer than five words are too short to be recognised.

Null texts are empty, rows with equal doc_id and text count as one document, and
empty tables give no rows.  Other columns are ignored or carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import text_or_empty, written
from tidemark.tables import read_table

WINDOW_WORDS = 5
MIN_SHARE = 0.8
MIN_RUN = 16
# Windows with fewer plain words hold hardly more than placeholders, and match only with their own numbers and names.
MIN_PLAIN = 2

# Words that are a unit when they follow a number.
UNITS = ("mm cm m km in ft yd mi g kg mg lb oz t l ml s min h ms hz kb mb gb tb w kw v a k c f usd eur gbp "
         "metres meters metre meter kilometres kilometers miles feet inches yards grams kilograms pounds ounces tons tonnes litres liters "
         "seconds minutes hours days weeks months years dollars cents euros percent degrees").split()

# Window hashes that one pass over the documents looks for; a larger benchmark takes more passes.
HASHES_PER_PASS = 1_000_000
# Bytes of text that are cut into words together.
BYTES_AT_ONCE = 2_000_000

NUMBER, NAME, UNIT = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
BYTE_FACTOR, WORD_FACTOR = np.uint64(0x100000001B3), np.uint64(0x9FB21C651E98DF25)

BYTES = np.arange(256)
IS_SPACE = (BYTES == 0x20) | (BYTES >= 0x09) & (BYTES <= 0x0D)
IS_DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
IS_CAPITAL = (BYTES >= 0x41) & (BYTES <= 0x5A)
IS_SOLID = IS_DIGIT | IS_CAPITAL | (BYTES >= 0x61) & (BYTES <= 0x7A) | (BYTES >= 0x80)
LOWER = np.where(IS_CAPITAL, BYTES + 0x20, BYTES).astype(np.uint8)
ENDS_SENTENCE = np.isin(BYTES, list(b".!?:\n"))


def powers(factor: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, factor, dtype=np.uint64)) if count else np.zeros(0, np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of ``texts``: the text's number, the hash of the word and of its place in the template.

    Words without a letter or digit are left out.
    """
    raw = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    space = IS_SPACE[raw]
    begins = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    solid = np.flatnonzero(IS_SOLID[raw])
    if not len(solid):
        return (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2)
    word = np.searchsorted(begins, solid, side="right") - 1 if len(begins) < 1000 else (np.cumsum(np.bincount(begins, minlength=len(raw))) - 1)[solid]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    word = word[first]
    lengths = np.diff(np.append(first, len(solid)))
    letters = LOWER[raw[solid]]
    # The capital letters of Latin-1 differ from the small ones in one bit of their second byte.
    wide = (raw[solid] >= 0x80) & (raw[solid] <= 0x9E) & (raw[solid] != 0x97) & (raw[solid - 1] == 0xC3)
    letters = np.where(wide, letters + 0x20, letters)
    place = np.arange(len(solid)) - np.repeat(first, lengths)
    values = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers(BYTE_FACTOR, int(lengths.max()))[place], first)
    has_digit = np.add.reduceat(IS_DIGIT[raw[solid]].astype(np.int64), first) > 0
    # A capital letter makes a name, except where a sentence begins.
    before = begins[word] - 2
    starts_sentence = (before < 0) | ENDS_SENTENCE[raw[np.maximum(before, 0)]] | (raw[np.maximum(before + 1, 0)] == 0x0A)
    is_name = (IS_CAPITAL[raw[solid[first]]] | wide[np.minimum(first + 1, len(solid) - 1)] & (raw[solid[first]] == 0xC3)) & ~starts_sentence
    text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), begins[word], side="right")
    follows_number = np.concatenate([[False], has_digit[:-1] & (text[1:] == text[:-1])])
    is_unit = np.isin(values, UNIT_HASHES) & follows_number if UNIT_HASHES is not None else np.zeros(len(word), bool)
    template = np.where(has_digit, np.uint64(NUMBER), np.where(is_unit, np.uint64(UNIT), np.where(is_name, np.uint64(NAME), values)))
    return text, values, template


UNIT_HASHES: np.ndarray | None = None
UNIT_HASHES = word_hashes([unit.encode() for unit in UNITS])[1]


def window_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of windows, given the template hashes of their first words, second words and so on."""
    hashes = np.zeros(len(words[0]), dtype=np.uint64)
    for word in words:
        hashes = (hashes + word) * WORD_FACTOR
        hashes ^= hashes >> np.uint64(32)
    return hashes


def windows(texts: list[bytes], plain_starts: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every template window; text number and slot of all words, and which windows start plain.

    With ``plain_starts``, windows that start with a name or unit come a second time, with that word as a plain one.
    """
    text, values, template = word_hashes(texts)
    count = max(0, len(text) - WINDOW_WORDS + 1)
    following = lambda words, first=0: [words[offset:offset + count] for offset in range(first, WINDOW_WORDS)]
    plain_words = sum(following((template == values).astype(np.int8)), np.zeros(count, np.int8))
    exact, typed = window_hashes(following(values)), window_hashes(following(template))
    hashes = np.where(plain_words < MIN_PLAIN, exact, typed)
    at = np.flatnonzero(text[:count] == text[WINDOW_WORDS - 1:]) if count else np.zeros(0, np.int64)
    again = at[(template[at] == np.uint64(NAME)) | (template[at] == np.uint64(UNIT))] if plain_starts else at[:0]
    again = again[plain_words[again] + 1 >= MIN_PLAIN]
    plain = window_hashes([values[again], *[template[again + offset] for offset in range(1, WINDOW_WORDS)]])
    slots = np.where(template == values, np.uint64(0), values).view(np.int64)
    return np.concatenate([hashes[at], plain]), np.concatenate([at, again]), text, slots, np.arange(len(at) + len(again)) >= len(at)


def template_windows(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``id, text_hash, place, hash, slots`` of the template windows of every row of ``rows(id, text_hash, bytes)``.

    ``slots`` are the hashes of the words behind a window's placeholders, zero for
    other words.  With ``wanted``, sorted window hashes, other windows are left out,
    and a window's first word may also stand for itself.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            ends = np.cumsum([len(text) for text in texts]) // BYTES_AT_ONCE
            for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                hashes, at, text, slots, plain = windows([texts[i] for i in group], wanted is not None)
                if wanted is not None:
                    # Most windows miss a table of the hashes' first bits, which is quicker than a search.
                    hit = np.flatnonzero(table[hashes >> np.uint64(44)])
                    hit = hit[np.isin(hashes[hit], wanted)]
                    hashes, at, plain = hashes[hit], at[hit], plain[hit]
                begins = np.searchsorted(text, np.arange(len(group)))
                spans = slots[at[:, None] + np.arange(WINDOW_WORDS)] if len(at) else np.zeros((0, WINDOW_WORDS), np.int64)
                spans[plain, 0] = 0
                rows = pa.array(group[text[at]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at - begins[text[at]], pa.int64()),
                     pa.array(hashes.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, spans.size + 1, WINDOW_WORDS, dtype=np.int32), spans.ravel())],
                    names=["id", "text_hash", "place", "hash", "slots"])

    table = np.zeros(1 << 20, dtype=bool)
    if wanted is not None:
        table[wanted >> np.uint64(44)] = True
    return rows.mapInArrow(found, "id long, text_hash long, place long, hash long, slots array<long>")


def keyed(rows: DataFrame, name: str) -> DataFrame:
    text = text_or_empty()
    return rows.select(F.col(name).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("bytes"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items they hold: ``doc_id, text_hash, item_id, n_windows, n_found, longest``."""
    items = template_windows(keyed(benchmark, "item_id")).select(
        F.col("id").alias("item_id"), F.col("text_hash").alias("item_hash"), F.col("place").alias("item_place"), "hash", F.col("slots").alias("item_slots"))
    items = written(items.dropDuplicates(["item_id", "item_hash", "item_place"]), "benchmark-windows")
    sizes = items.groupBy("item_id", "item_hash").agg(F.count_distinct("item_place").alias("n_windows"))
    hashes = items.select("hash").distinct()
    passes = -(-hashes.count() // HASHES_PER_PASS)
    texts, hits = keyed(docs, "doc_id"), []
    for turn in range(passes):
        block = hashes.where(F.pmod(F.xxhash64("hash"), F.lit(passes)) == turn).toPandas()["hash"]
        hits.append(template_windows(texts, np.sort(block.to_numpy(dtype=np.int64).view(np.uint64))))
    found = reduce(DataFrame.unionByName, hits) if hits else template_windows(texts.limit(0))
    found = written(found.distinct(), "window-hits")
    matched = found.join(items, "hash").withColumn("offset", F.col("place") - F.col("item_place"))
    copy = ["id", "text_hash", "item_id", "item_hash", "offset"]
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0)
    # At most one value pair for each slot of the item.
    copies = matched.groupBy(*copy).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["item_slots"]))) == F.size("pairs")
    held = (copies.where(consistent).groupBy(*copy[:4])
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"), F.max(F.size("places")).alias("longest")))
    sizes = sizes.withColumnsRenamed({"item_id": "_item_id", "item_hash": "_item_hash"})
    return (held.join(sizes, F.col("item_id").eqNullSafe(F.col("_item_id")) & (F.col("item_hash") == F.col("_item_hash")))
            .where((F.col("n_found") >= MIN_SHARE * F.col("n_windows")) | (F.col("longest") >= MIN_RUN))
            .select(F.col("id").alias("doc_id"), "text_hash", "item_id", "n_windows", "n_found", "longest"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    kept = docs.columns
    leaks = contaminated(docs, benchmark).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    rows = docs.select(F.struct(*kept).alias("row"), "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    return rows.join(leaks, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left_anti").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that hold items of the ``benchmark`` table, and how much of them."""
    found = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("text_hash").distinct()
