"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import written


def components(links: DataFrame) -> DataFrame:
    """The smallest member of its component for every end of ``links(a, b)``: ``member, root``.

    Each round first hangs the larger neighbours of every member on its smallest
    neighbour, then the smaller ones; the links never outnumber the input, and
    the rounds grow with the logarithm of the longest chain.  Every round is
    written, and only its row count and checksum reach the caller.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = written(hang_smaller(hang_larger(links)), "links")
        # (member, root) pairs are final once a round leaves them as they were.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.groupBy(F.col("a").alias("member")).agg(F.min("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct())


def hang_larger(links: DataFrame) -> DataFrame:
    """Link each member's larger neighbours to the smallest of the member and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def hang_smaller(links: DataFrame) -> DataFrame:
    """Link each member and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
