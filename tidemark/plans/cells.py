"""Cell-store jobs: pick current cells, sum sales per key prefix, write sums back, apply puts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cells as ops
from tidemark.session import run_folder
from tidemark.sources import cells as store
from tidemark.tables import read_table


def sales_cell_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Current ``cf:sales`` and ``cf:refund`` values of every row that has either."""
    return store.scan_cells(read_table(spark, folder, "cells"), "cf", ["sales", "refund"])


def sum_by_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Total and number of valid current ``cf:sales`` cells per row-key prefix."""
    return ops.sum_by_key_prefix(read_table(spark, folder, "cells"), "cf", "sales")


def sales_sum_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Scan family cf, sum sales per key prefix and write each sum as a cf:sum cell.

    The cells go to ``output`` (a new folder under the checkpoint root by
    default), never to the input store; writing the same sums again leaves
    the output unchanged.  Returns the written cells.
    """
    sums = ops.sum_by_key_prefix(read_table(spark, folder, "cells"), "cf", "sales")
    out_cells = ops.sums_as_cells(sums)
    output = output or run_folder(spark, "sales-sums")
    out_cells.write.mode("overwrite").partitionBy("family").parquet(output)
    return store.read_snapshot(spark, output).drop("version")


def upsert_cells(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply ``cell_puts`` to ``cells`` and write the result as a new snapshot."""
    merged = store.upsert_cells(read_table(spark, folder, "cells"), read_table(spark, folder, "cell_puts"))
    output = output or run_folder(spark, "cells-snapshot")
    store.write_snapshot(merged, output)
    return store.read_snapshot(spark, output)


# DuckDB statements over ``cells`` and ``cell_puts``.
SALES_REFUND_PIVOT_SQL = """
WITH ranked AS (
  SELECT row_key, qualifier, value,
         row_number() OVER (PARTITION BY row_key, qualifier ORDER BY version DESC) AS rn
  FROM cells WHERE family = 'cf' AND qualifier IN ('sales', 'refund')
)
SELECT row_key, max(value) FILTER (WHERE qualifier = 'sales') AS sales,
       max(value) FILTER (WHERE qualifier = 'refund') AS refund
FROM ranked WHERE rn = 1 GROUP BY row_key
"""

SALES_PER_PREFIX_SQL = """
WITH current AS (
  SELECT row_key, value FROM (
    SELECT row_key, value, row_number() OVER (PARTITION BY row_key ORDER BY version DESC) AS rn
    FROM cells WHERE family = 'cf' AND qualifier = 'sales') WHERE rn = 1
), counted AS (
  SELECT split_part(row_key, '#', 1) AS prefix, TRY_CAST(value AS INTEGER) AS v FROM current
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
)
SELECT prefix, sum(v)::BIGINT AS total, count(*)::BIGINT AS cells FROM counted GROUP BY prefix
"""

SALES_SUM_CELLS_SQL = """
SELECT prefix AS row_key, 'cf' AS family, 'sum' AS qualifier, CAST(total AS VARCHAR) AS value
FROM (""" + SALES_PER_PREFIX_SQL + ")"

UPSERTED_CELLS_SQL = """
WITH tagged AS (
  SELECT row_key, family, qualifier, version, value, 0 AS put FROM cells
  UNION ALL
  SELECT row_key, family, qualifier, version, value, 1 AS put FROM cell_puts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, put DESC, value DESC NULLS LAST) AS rn
  FROM tagged
)
SELECT row_key, family, qualifier, timezone('UTC', version) AS version, value FROM ranked WHERE rn = 1
"""
