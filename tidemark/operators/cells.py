"""Aggregates over the cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strict_int
from tidemark.sources.cells import current_cells


def sum_by_key_prefix(cells: DataFrame, family: str = "cf", qualifier: str = "sales",
                      sep: str = "#") -> DataFrame:
    """Sum the current integer value of one cell over row keys sharing their first segment.

    Only values that are a sign and digits within 32 bits count; the prefix
    is the key up to the first ``sep`` or the whole key.  Partial aggregation
    keeps a prefix that owns many rows from landing whole on one task.
    """
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    current = current_cells(picked)
    counted = current.select(F.substring_index("row_key", sep, 1).alias("prefix"),
                             strict_int(F.col("value")).alias("v")).where(F.col("v").isNotNull())
    return counted.groupBy("prefix").agg(F.sum(F.col("v").cast("long")).alias("total"),
                                         F.count(F.lit(1)).alias("cells"))


def sums_as_cells(sums: DataFrame, family: str = "cf", qualifier: str = "sum") -> DataFrame:
    """Turn per-prefix totals into cells ``family:qualifier`` holding the decimal text of the total."""
    return sums.select(F.col("prefix").alias("row_key"), F.lit(family).alias("family"),
                       F.lit(qualifier).alias("qualifier"), F.col("total").cast("string").alias("value"))
