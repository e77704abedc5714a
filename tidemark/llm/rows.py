"""Helpers the corpus operators share: written intermediate tables, let-bindings and running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder

# White space and words as the corpus operators define them: ASCII white space only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a new table in the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a re-read, not the
    steps before.
    """
    spark = frame.sparkSession
    path = run_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(docs: DataFrame, row_id: Column | None, label: str) -> DataFrame:
    """Every row of ``docs`` whole, as ``row``, with its ``row_id``.

    Without a ``row_id`` the rows are numbered and written, so that they keep
    their numbers.  Rows of files have a place there already (:func:`place_in_files`),
    which saves the copy.
    """
    row = F.struct(*docs.columns).alias("row")
    if row_id is not None:
        return docs.select(row, row_id.alias("row_id"))
    return written(docs.select(row, F.monotonically_increasing_id().alias("row_id")), label)


def place_in_files() -> Column:
    """An id for each row of a table just read from Parquet files: its file and its place in it."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order.

    Every kind of white space becomes a plain space first: splitting at one
    fixed character needs no pattern matching.
    """
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.filter(F.split(text, " "), lambda word: word != "")


def running_totals(frame: DataFrame, order: list[str], value: str, total: str, label: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before each row in the order given.

    Rows are cut into sampled ranges of the order columns and written, so a
    frequent leading value spreads over many ranges; each range sums its own
    rows and adds the sum of the ranges before it.  Only one row per range
    meets in a single task.  Rows equal in all order columns come in any order,
    so include enough columns to make ties interchangeable.
    """
    ranged = (frame.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_place", F.monotonically_increasing_id()))
    ranged = written(ranged, label)
    ranges = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, "_range")
            .withColumn(total, F.col("_offset") + F.col("_own"))
            .drop("_range", "_place", "_own", "_offset"))
