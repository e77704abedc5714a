"""SimHash near-dedup: documents whose 64-bit fingerprints differ in few bits form one group.

Words are runs of anything but ASCII white space, with A-Z in lower case; the
fingerprint has a bit where more than half of the hashes of all word shingles
have it.  The fingerprints are cut into blocks.  Two that differ in at most two
bits agree in at least two of four blocks, so only fingerprints that share two
blocks with another one are compared.

Within such a bucket, which may be large, pairs are not listed.  Two
fingerprints differ in at most two bits exactly if flipping at most one bit of
each can give the same value, so each is listed under itself and its one-bit
neighbours and linked to the smallest fingerprint listed there.  Every link's
distance is then checked.  The work grows with the fingerprints, not with their
pairs.

Texts without words, null ones too, have fingerprint zero, and link like any
other.  Repeated rows share a fingerprint.  Rows without a doc_id get their
group's smallest doc_id, or null if it has none.  An empty table gives no rows,
other columns are ignored or carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.rows import numbered, written
from tidemark.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text."""
    words = text.lower().split()     # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end - 1], HASH_SEED) for start, end in zip(starts, ends[size - 1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):     # 64 bytes a hash: bounded for any length
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the ``fingerprint`` of every row, as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found = pa.array([fingerprint(text.as_py() or b"") for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*keep, "fingerprint"])

    rows = docs.select(*keep, F.col("text").cast("binary").alias("_bytes"))
    schema = rows.drop("_bytes").withColumn("fingerprint", F.lit(None).cast("long")).schema
    return rows.mapInArrow(hashed, schema)


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints at ``MAX_DISTANCE`` or fewer bits."""
    blocks = [((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * i) for i in range(BLOCKS)]
    masks = [signed(sum(kept)) for kept in combinations(blocks, BLOCKS - MAX_DISTANCE)]
    prints = prints.select("fingerprint").distinct()
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("block", "key"))
    # In a bucket of several fingerprints, only bits in which they differ can part two of them.
    buckets = (keyed.groupBy("block", "key")
               .agg(F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("differing"))
               .where("differing != 0"))
    candidates = keyed.join(buckets, ["block", "key"]).groupBy("fingerprint").agg(F.bit_or("differing").alias("differing"))
    flips = F.filter(F.array(*[F.lit(signed(1 << i)) for i in range(64)]), lambda bit: bit.bitwiseAND(F.col("differing")) != 0)
    near = candidates.select("fingerprint", F.explode(F.concat(F.array(F.lit(0).cast("long")), flips)).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    smallest = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("last")).where("b != last")
    return (near.join(smallest, "value").select(F.col("fingerprint").alias("a"), "b").where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))


def signed(bits: int) -> int:
    """64 bits as the signed number a long column holds."""
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; component_id is the group's smallest doc_id."""
    prints = written(fingerprints(docs, "doc_id"), "fingerprints")
    roots = written(components(close_links(prints)), "fingerprint-roots")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = (first.join(roots, F.col("fingerprint") == F.col("member"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, row_id: Column | None = None) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest doc_id.

    Of several rows with that doc_id one stays; rows without a doc_id stay only in groups that have none.
    Different texts stay, whether or not they share a doc_id or have none.
    """
    rows = numbered(docs, row_id, "numbered-documents")
    prints = written(fingerprints(rows.select("row.doc_id", "row.text", "row_id"), "doc_id", "row_id"), "fingerprints")
    roots = written(components(close_links(prints)), "fingerprint-roots")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first")
    firsts = (prints.groupBy("fingerprint").agg(first)
              .join(roots, F.col("fingerprint") == F.col("member"), "left")
              .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first")))
    return rows.join(firsts.select("first.row_id"), "row_id", "left_semi").select("row.*")


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the ``documents`` table."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
