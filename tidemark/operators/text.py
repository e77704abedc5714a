"""Token streams and word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import tokens


def tokenize(lines: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """One row per token occurrence: the key columns, its 1-based position and the token."""
    return lines.select(*keys, F.posexplode(tokens(F.col(text))).alias("_pos", "token")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def word_count(lines: DataFrame, text: str) -> DataFrame:
    """Occurrences of every token, case and punctuation kept.

    Counting is a partial aggregation per task followed by a merge after the
    shuffle, so a very common word costs one row per task on the wire.
    """
    words = lines.select(F.explode(tokens(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
