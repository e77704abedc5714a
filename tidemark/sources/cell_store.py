"""A cell store that takes puts without being rewritten: key ranges, small deltas, and merging on read.

Row keys are cut into ranges, each with files of its own.  A batch of puts adds a
delta to the ranges it touches and leaves all others alone; a range with
``MAX_DELTAS`` of them is merged into a new base.  Which files make up the store
is written last, as a list under the number of the batch.  So a reader sees a batch
whole or not at all, a failed one can run again, and files that are being read are
never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.cells import CELL, CELL_COLUMNS
from tidemark.streaming.sinks import nothing_written

RANGES = 64
MAX_DELTAS = 4

STORED_CELL = "row_key string, family string, qualifier string, version timestamp, value string, batch long"
FILE_LIST = "key_range int, batch long, first_key string"


def newest(cells: DataFrame) -> DataFrame:
    """The winning version of every cell; on equal versions that of the latest batch, then the greatest value."""
    best = cells.groupBy(*CELL).agg(F.max(F.struct("version", "batch", "value")).alias("_v"), F.first("key_range").alias("key_range"))
    return best.select(*CELL, "_v.version", "_v.value", "_v.batch", "key_range")


def range_of(key: Column, first_keys: list[str]) -> Column:
    """The range that ``key`` falls into: a binary search for the last of the sorted ``first_keys`` that is not above it."""
    bounds = F.array(*[F.lit(first) for first in first_keys])
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(first_keys).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= key, at + step).otherwise(at))


@dataclass(frozen=True)
class CellStore:
    """The store under ``root``; batch 0 creates it, and every further batch has the next number."""

    spark: SparkSession
    root: str

    def files(self, batch: int | None = None) -> DataFrame:
        """The bases and deltas that make up the store: by ``key_range``, the ``batch`` that wrote them."""
        lists = self.spark.read.schema(f"{FILE_LIST}, as_of long").parquet(f"{self.root}/files")
        as_of = self.last_batch() if batch is None else batch
        return lists.where((F.col("as_of") == as_of) & F.col("key_range").isNotNull()).drop("as_of")

    def last_batch(self) -> int | None:
        """The number of the last batch, None before the store is created."""
        try:
            return self.spark.read.schema("as_of long").parquet(f"{self.root}/files").agg(F.max("as_of")).first()[0]
        except AnalysisException as exc:
            if nothing_written(exc):
                return None
            raise

    def create(self, cells: DataFrame, ranges: int = RANGES) -> None:
        """Write the first cells, cut into ranges of about equal size."""
        ranged = cells.select(*CELL_COLUMNS, F.lit(0).cast("long").alias("batch")).repartitionByRange(ranges, "row_key")
        self._write(ranged.withColumn("key_range", F.spark_partition_id()), 0)
        first_keys = self._read(0).groupBy("key_range").agg(F.min("row_key").alias("first_key"))
        self._commit(first_keys.select("key_range", F.lit(0).cast("long").alias("batch"), "first_key"), 0)

    def put(self, puts: DataFrame, batch: int) -> None:
        """Apply one batch of puts.  A batch that was applied already changes nothing."""
        if batch <= self.last_batch():
            return
        files = [tuple(row) for row in self.files().collect()]      # a few rows for each range
        first_keys = dict(sorted((key_range, first) for key_range, _, first in files))
        numbers = list(first_keys)
        if not numbers:
            numbers, first_keys = [0], {0: ""}
        place = range_of(F.col("row_key"), list(first_keys.values()))
        key_range = F.get(F.array(*map(F.lit, numbers)), place).alias("key_range")
        self._write(newest(puts.select(*CELL_COLUMNS, F.lit(batch).cast("long").alias("batch"), key_range)), batch)
        touched = {row[0] for row in self._read(batch).select("key_range").distinct().collect()}
        deltas = {number: [b for n, b, _ in files if n == number] for number in numbers}
        full = sorted(number for number in touched if len(deltas[number]) >= MAX_DELTAS)
        if full:
            parts = [(number, b) for number in full for b in [*deltas[number], batch]]
            merged = newest(self._read_parts(parts))
            merged.write.mode("overwrite").partitionBy("key_range").parquet(f"{self.root}/merged/written={batch}")
        # A merged range is told from a delta by the negative number of its batch.
        kept = [(n, b) for n in numbers if n not in full for b in deltas[n]]
        added = [(n, batch) for n in sorted(touched - set(full))] + [(n, -batch) for n in full]
        rows = [(n, b, first_keys[n]) for n, b in kept + added]
        self._commit(self.spark.createDataFrame(rows, FILE_LIST), batch)

    def read(self, batch: int | None = None) -> DataFrame:
        """The current cells, or those after an earlier ``batch``."""
        parts = [(row.key_range, row.batch) for row in self.files(batch).collect()]
        return newest(self._read_parts(parts)).select(*CELL_COLUMNS)

    def _folder(self, batch: int) -> str:
        return f"{self.root}/cells/written={batch}" if batch >= 0 else f"{self.root}/merged/written={-batch}"

    def _write(self, cells: DataFrame, batch: int) -> None:
        cells.write.mode("overwrite").partitionBy("key_range").parquet(self._folder(batch))

    def _read(self, batch: int) -> DataFrame:
        return self.spark.read.schema(f"{STORED_CELL}, key_range int").parquet(self._folder(batch))

    def _read_parts(self, parts: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{self._folder(batch)}/key_range={key_range}" for key_range, batch in parts]
        if not paths:
            return self.spark.createDataFrame([], f"{STORED_CELL}, key_range int")
        rows = self.spark.read.schema(STORED_CELL).parquet(*paths)
        return rows.withColumn("key_range", F.regexp_extract("_metadata.file_path", "/key_range=([0-9]+)/", 1).cast("int"))

    def _commit(self, files: DataFrame, batch: int) -> None:
        # One row without a range, so that the list of an empty store has a row too.
        mark = self.spark.createDataFrame([(None, batch, None)], FILE_LIST)
        files.unionByName(mark).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/files/as_of={batch}")
