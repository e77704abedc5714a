"""A wide-column store kept as versioned cells ``(row_key, family, qualifier, version, value)``.

Each snapshot of the store is a Parquet table partitioned by ``family``, so a
read of one family prunes the others.  Writes always go to a new snapshot
folder; the snapshot being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["version", "value"]

# Declared for reads: families stay text, whatever they look like, and an empty store has its columns.
CELL_SCHEMA = "row_key string, family string, qualifier string, version timestamp, value string"


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell (versions of one cell that tie are identical)."""
    newest = cells.groupBy(*CELL).agg(F.max(F.struct("version", "value")).alias("_v"))
    return newest.select(*CELL, F.col("_v.version").alias("version"), F.col("_v.value").alias("value"))


def scan_cells(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key holding any of ``qualifiers`` in ``family``: a text column per qualifier.

    Each column is the current value of that cell, null when absent.
    """
    picked = cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    wide = picked.groupBy("row_key").pivot("qualifier", qualifiers).agg(
        F.max(F.struct("version", "value")))
    return wide.select("row_key", *[F.col(q)["value"].alias(q) for q in qualifiers])


def upsert_cells(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts: per cell, the newest version over both wins.

    On equal versions a put beats the stored value, and among puts the
    greatest value wins (null lowest), so repeating a batch changes nothing.
    """
    tagged = (store.select(*CELL_COLUMNS).withColumn("_put", F.lit(0))
              .unionByName(puts.select(*CELL_COLUMNS).withColumn("_put", F.lit(1))))
    best = tagged.groupBy(*CELL).agg(F.max(F.struct("version", "_put", "value")).alias("_v"))
    return best.select(*CELL, F.col("_v.version").alias("version"), F.col("_v.value").alias("value"))


def write_snapshot(cells: DataFrame, path: str) -> None:
    """Write a store snapshot partitioned by family (replacing that folder only)."""
    cells.select(*CELL_COLUMNS).write.mode("overwrite").partitionBy("family").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A store snapshot written by :func:`write_snapshot`."""
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_COLUMNS)
