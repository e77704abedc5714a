"""Line dedup: lines that recur across documents stay only in the last of them.

Documents come in batches, largest doc_ids first.  What is known of all lines
lies in sorted runs of line hashes, one run per batch.  A new batch is merged
against the runs with an anti-join: a line that no run holds yet stays in the
last document of this batch, and every other line has its place in an earlier
batch.  The batch then adds its own run.  When a level holds ``FAN_OUT`` runs
they are compacted into one run of the next level, so many batches still leave
few runs to merge.

Lines are compared without outer white space and with A-Z in lower case.
Shorter keys than ``MIN_CHARS`` never go.  Null texts count as one empty line;
documents without a doc_id count for no line but lose theirs; rows of one doc_id
count as one document.  Very long texts are split and hashed whole.  An empty table gives no rows, other columns are ignored.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import text_or_empty, written
from tidemark.operators.relational import join_hot
from tidemark.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FAN_OUT = 3
LINE = ["hash", "check"]     # two independent 64-bit hashes name a line


def line_key(line: Column) -> Column:
    """A line as it is compared."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # Only A-Z change: lower() does just that on pure ASCII, and faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def line_hashes(docs: DataFrame) -> DataFrame:
    """One row per line that may go: ``doc_id, text_hash, line_no, hash, check``."""
    text = text_or_empty()
    keys = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line_no"), line_key(line).alias("key")))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.explode(keys).alias("line"))
    return (lines.where(F.length("line.key") >= MIN_CHARS)
            .select("doc_id", "text_hash", "line.line_no", F.xxhash64("line.key").alias("hash"),
                    F.xxhash64(F.lit(1), "line.key").alias("check")))


class LineRuns:
    """Levelled sorted runs with, for each line, its number of documents and the one it stays in.

    ``stays_in`` is set in the one run whose batch brought the line first.
    """

    def __init__(self, fan_out: int = FAN_OUT):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add the line hashes of a batch, whose doc_ids must all lie below those of earlier batches."""
        batch = lines.groupBy(*LINE).agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("stays_in"))
        if self.runs():
            known = reduce(DataFrame.unionByName, [run.where("stays_in is not null").select(*LINE) for run in self.runs()])
            batch = written(batch, "line-batch")
            new = batch.join(known.hint("merge"), LINE, "left_anti")
            old = batch.join(known.hint("merge"), LINE, "left_semi")
            batch = new.unionByName(old.withColumn("stays_in", F.lit(None).cast(batch.schema["stays_in"].dataType)))
        self.levels[0].append(self.sorted_run(batch))
        self.compact()

    def compact(self) -> None:
        """Merge every full level into one run of the next."""
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fan_out:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self.sorted_run(self.merged(level)))
                self.levels[depth] = []

    @staticmethod
    def merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*LINE).agg(
            F.sum("n_docs").alias("n_docs"), F.any_value("stays_in", True).alias("stays_in"))

    @staticmethod
    def sorted_run(rows: DataFrame) -> DataFrame:
        return written(rows.repartition(*LINE).sortWithinPartitions(*LINE), "line-run")

    def repeated(self, min_documents: int) -> DataFrame:
        """Lines found in at least ``min_documents`` documents, and the document each stays in."""
        return self.merged(self.runs()).where(F.col("n_docs") >= min_documents).select(*LINE, "stays_in")


def descending_batch(lines: DataFrame, batches: int) -> Column:
    """The batch of a row: ranges of doc_id with about as many lines each, the largest doc_ids in batch 0."""
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    return sum(((F.col("doc_id") <= cut).cast("int") for cut in cuts), F.lit(0))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Every row's ``doc_id``, the number of lines before and dropped, and the text that stays."""
    lines = written(line_hashes(docs), "lines")
    batch_of = descending_batch(lines, batches)
    store = LineRuns()
    for batch in range(batches):
        store.add(lines.where(batch_of == batch))
    repeated = written(store.repeated(MIN_DOCUMENTS), "repeated-lines")
    dropped = (join_hot(lines, repeated, LINE)
               .where(~F.col("doc_id").eqNullSafe(F.col("stays_in")))
               .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
               .agg(F.array_sort(F.collect_set("line_no")).alias("gone")))
    text = text_or_empty()
    joined = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
              .join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")), "left"))
    split = F.split("text", "\n")
    # The stretches between dropped lines, so that long texts take one step per dropped line.
    ends = F.concat("gone", F.array(F.size(split)))
    kept = F.flatten(F.transform(ends, lambda end, i: F.slice(
        split, F.coalesce(F.get(F.col("gone"), i - 1) + 2, F.lit(1)),
        end - F.coalesce(F.get(F.col("gone"), i - 1) + 1, F.lit(0)))))
    return joined.select(
        "doc_id", F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document of the ``documents`` table and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
