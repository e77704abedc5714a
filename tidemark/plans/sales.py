"""Sales over time: refreshing every customer's sum after new puts, and the sums at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import strict_int
from tidemark.operators.cells import sum_by_key_prefix
from tidemark.session import run_folder
from tidemark.sources.cell_store import CellStore
from tidemark.tables import read_table


def customer(row_key: str = "row_key") -> Column:
    """The first segment of a row key."""
    return F.substring_index(row_key, "#", 1).alias("prefix")


def sales_cells(cells: DataFrame) -> DataFrame:
    return cells.where("family = 'cf' AND qualifier = 'sales'")


def sum_cells(cells: DataFrame) -> DataFrame:
    """A ``cf:sum`` cell per customer of ``cells``, as new as their newest sale; null if no value counts."""
    newest = sales_cells(cells).groupBy(customer()).agg(F.max("version").alias("version"))
    sums = sum_by_key_prefix(cells).select(F.col("prefix").alias("row_key"), F.col("total").cast("string").alias("value"))
    return newest.join(sums, F.col("prefix") == F.col("row_key"), "left").select(
        F.col("prefix").alias("row_key"), F.lit("cf").alias("family"), F.lit("sum").alias("qualifier"), "version", "value")


def refresh_sales(store: CellStore, sums: CellStore, puts: DataFrame, batch: int) -> DataFrame:
    """Apply a batch of puts to ``store`` and sum anew, in ``sums``, what the customers it touches have sold.

    Returns every customer's sum before and after.  The same batch again changes nothing.
    """
    store.put(puts, batch)
    touched = sales_cells(puts).select(customer()).distinct()
    sums.put(sum_cells(store.read().join(touched, customer() == F.col("prefix"), "left_semi")), batch)
    before, after = ({"row_key": "prefix", "value": f"total_{when}"} for when in ("before", "after"))
    totals = [sums.read(at).where("value IS NOT NULL").select("row_key", F.col("value").cast("long").alias("value")).withColumnsRenamed(names)
              for at, names in ((batch - 1, before), (batch, after))]
    return totals[0].join(totals[1], "prefix", "full")


def sales_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every customer's sales sum before and after ``cell_puts``, which are applied to a store made of ``cells``."""
    root = root or run_folder(spark, "sales")
    store, sums = CellStore(spark, f"{root}/cells"), CellStore(spark, f"{root}/sums")
    if sums.last_batch() is None:
        store.create(read_table(spark, folder, "cells"))
        sums.create(sum_cells(store.read(0)))
    return refresh_sales(store, sums, read_table(spark, folder, "cell_puts"), 1)


def sales_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's sales sum at the end of every day on which one of their cells got a version.

    A day's last version of a cell changes the sum by the difference to the cell's
    day before, so a customer's history is one small row per day, however many cells they have.
    """
    tables = [sales_cells(read_table(spark, folder, name)).select("row_key", "version", F.lit(place).alias("is_put"), "value")
              for place, name in enumerate(("cells", "cell_puts"))]
    day = F.date_from_unix_date(F.floor(F.unix_micros("version") / 86_400_000_000).cast("int"))
    last = tables[0].unionByName(tables[1]).groupBy("row_key", day.alias("day")).agg(F.max(F.struct("version", "is_put", "value")).alias("last"))
    counted = last.select("row_key", "day", strict_int(F.col("last.value")).cast("long").alias("value"))
    before = F.lag("value").over(Window.partitionBy("row_key").orderBy("day"))
    changes = counted.select(customer(), "day", (F.coalesce("value", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("sum"),
                             (F.col("value").isNotNull().cast("long") - before.isNotNull().cast("long")).alias("n"))
    days = changes.groupBy("prefix", "day").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("prefix").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cells = F.sum("n").over(so_far)
    return days.select("prefix", "day", F.when(cells > 0, F.sum("sum").over(so_far)).alias("total"), cells.alias("cells"))


# DuckDB statements over ``cells`` and ``cell_puts``.
_SALES_VERSIONS_SQL = """
WITH both_tables AS (
  SELECT row_key, version, value, 0 AS put FROM cells WHERE family = 'cf' AND qualifier = 'sales'
  UNION ALL SELECT row_key, version, value, 1 FROM cell_puts WHERE family = 'cf' AND qualifier = 'sales'
), versions AS (
  SELECT split_part(row_key, '#', 1) AS prefix, row_key, timezone('UTC', version) AS version, put,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS v, value
  FROM both_tables
)
"""

SALES_BEFORE_AND_AFTER_SQL = _SALES_VERSIONS_SQL + """
, stores AS (
  SELECT prefix, row_key, arg_max(v, version) AS v, true AS old FROM
    (SELECT prefix, row_key, version, coalesce(v::VARCHAR, '') AS v FROM versions WHERE put = 0) GROUP BY ALL
  UNION ALL
  SELECT prefix, row_key, coalesce(v::VARCHAR, ''), false FROM versions
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put DESC, value DESC NULLS LAST) = 1
)
SELECT prefix, sum(v::BIGINT) FILTER (WHERE old)::BIGINT AS total_before, sum(v::BIGINT) FILTER (WHERE NOT old)::BIGINT AS total_after
FROM stores WHERE v <> '' GROUP BY prefix
"""

SALES_PER_DAY_SQL = _SALES_VERSIONS_SQL + """
, days AS (
  SELECT DISTINCT prefix, version::DATE AS day FROM versions
), standing AS (
  SELECT days.prefix, day, v FROM days JOIN versions ON versions.prefix = days.prefix AND version::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY day, row_key ORDER BY version DESC, put DESC, value DESC NULLS LAST) = 1
)
SELECT prefix, day, sum(v)::BIGINT AS total, count(v)::BIGINT AS cells FROM standing GROUP BY ALL
"""
