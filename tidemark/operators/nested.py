"""Nested records: a struct plus an array of structs, flattened and rebuilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "--"


def explode_list(df: DataFrame, keys: list[Column | str], array: str, position: str = "pos") -> DataFrame:
    """One row per array element with its 1-based position; null and empty arrays give no row."""
    return df.select(*keys, F.posexplode(array).alias("_pos", "_elem")).select(
        "*", (F.col("_pos") + 1).cast("int").alias(position)).drop("_pos")


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column by its fields."""
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, f"{column}.*")


def fill_text(df: DataFrame, columns: list[str], marker: str = MISSING) -> DataFrame:
    """Replace nulls in the named text columns with ``marker``; other types keep their nulls."""
    return df.na.fill(marker, subset=columns)


def any_equals(columns: list[str], marker: str = MISSING) -> Column:
    """True where any of ``columns`` equals ``marker``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.col(c) == marker)
    return cond


def nest_distinct(df: DataFrame, key: str, element: Column | str, name: str) -> DataFrame:
    """Per key, the sorted list of distinct non-null elements (ascending, field by field, nulls first).

    Duplicates are removed by a shuffle on ``(key, element)`` with map-side
    partial de-duplication before anything is gathered per key.
    """
    elems = (df.select(F.col(key), F.col(element) if isinstance(element, str) else element)
             .toDF(key, "_e").where(F.col("_e").isNotNull()).distinct())
    return elems.groupBy(key).agg(F.sort_array(F.collect_list("_e")).alias(name))
