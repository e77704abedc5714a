"""User-supplied functions on the Arrow-batched Python path.

Users hand in plain Python functions over pandas objects; Spark ships them to
the executors and feeds them column batches through Arrow, never one row at a
time across the JVM boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function as a vectorised column function."""
    return F.pandas_udf(fn, return_type)


def filter_with(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series],
                columns: list[str]) -> DataFrame:
    """Keep rows for which ``predicate`` (a batch of the named columns -> booleans) is true."""

    @F.pandas_udf("boolean")
    def keep(*cols: pd.Series) -> pd.Series:
        batch = pd.concat(cols, axis=1, keys=columns)
        return predicate(batch).fillna(False).astype(bool)

    return df.where(keep(*[F.col(c) for c in columns]))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: StructType | str) -> DataFrame:
    """Map every batch of records to new records with ``fn`` (one output row per input row)."""

    def apply(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: StructType | str) -> DataFrame:
    """Map every batch of records to any number of new records with ``fn``."""
    return map_rows(df, fn, schema)


def table_function(df: DataFrame, handler: type, schema: StructType | str, keys: list[str], order: list[str]) -> DataFrame:
    """Give the rows of each combination of ``keys``, in ``order``, to a ``handler`` of their own.

    Its ``eval(row)`` yields any number of new rows for each row, and
    ``terminate()``, if it has one, for the end.  Rows pass one by one, so a key
    may have any number of them.
    """
    return F.udtf(handler, returnType=schema)(df.asTable().partitionBy(*keys).orderBy(*order))


def reduce_by_key(df: DataFrame, keys: list[str], value: str,
                  merge: Callable[[pd.Series], object], schema: StructType | str) -> DataFrame:
    """Reduce ``value`` per key with an associative, commutative ``merge`` of a Series.

    The merge runs twice: within each input partition before the shuffle,
    then, after hashing the partial results by key, within each output
    partition.  A hot key therefore sends one partial value per input
    partition across the network, and Python is called once per partition,
    not once per key.
    """
    out_cols = keys + [value]

    def reduced(part: pd.DataFrame) -> pd.DataFrame:
        return part.groupby(keys, dropna=False, sort=False)[value].agg(merge).reset_index()[out_cols]

    def reduce_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Batch by batch, so that only one value per key and batch is held.
        parts = [reduced(batch[out_cols]) for batch in batches if len(batch)]
        if parts:
            yield reduced(pd.concat(parts, ignore_index=True)) if len(parts) > 1 else parts[0]

    partials = df.select(*out_cols).mapInPandas(reduce_batches, schema)
    return partials.repartition(*keys).mapInPandas(reduce_batches, schema)
