"""Title term counts through user-supplied functions, on the Arrow-batched Python path.

The user hands in four plain functions over pandas Series: a normaliser, a
splitter, a term filter and an associative, commutative merge.  They run in
the executors' Python workers on column batches; the merge runs once per
partition before the shuffle and once per key after it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import userfn
from tidemark.sources.pageview import valid_pageviews
from tidemark.tables import read_table


def lower_and_mark(titles: pd.Series) -> pd.Series:
    """Lower-case, then every character outside a-z and 0-9 becomes an underscore."""
    return titles.str.lower().str.replace(r"[^a-z0-9]", "_", regex=True)


def cut_at_underscores(titles: pd.Series) -> pd.Series:
    """User splitter: cut a title at underscores."""
    return titles.str.split("_")


def non_empty(terms: pd.Series) -> pd.Series:
    """User filter: keep non-empty terms."""
    return terms.str.len() > 0


def add(counts: pd.Series) -> int:
    """User merge: the sum of counts."""
    return int(counts.sum())


def term_counts_with(log: DataFrame, normalize: Callable[[pd.Series], pd.Series],
                     split: Callable[[pd.Series], pd.Series], keep: Callable[[pd.Series], pd.Series],
                     merge: Callable[[pd.Series], object]) -> DataFrame:
    """Count title terms with the user's normaliser, splitter, filter and merge."""
    norm = userfn.scalar_udf(normalize, "string")
    pieces = userfn.scalar_udf(split, "array<string>")
    terms = log.select(F.explode(pieces(norm(F.col("title")))).alias("term"))
    kept = userfn.filter_with(terms, lambda batch: keep(batch["term"]), ["term"])
    ones = kept.select("term", F.lit(1).cast("long").alias("n"))
    return userfn.reduce_by_key(ones, ["term"], "n", merge, "term string, n long")


def user_function_term_counts(spark: SparkSession, folder: str, normalize=lower_and_mark,
                              split=cut_at_underscores, keep=non_empty, merge=add) -> DataFrame:
    """Title term counts through the four user functions."""
    log = valid_pageviews(read_table(spark, folder, "pageview_lines"))
    return term_counts_with(log, normalize, split, keep, merge)
