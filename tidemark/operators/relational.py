"""Relational operators: joins, whole-table and grouped aggregates, ordered windows.

Joins are equi-joins planned by Catalyst; a small side is broadcast only
behind a row-count check (``join_with_small``).  Ordered windows over a whole
table never run in one task: rows are numbered through sampled ranges and
their offsets, and each fixed-size bucket borrows only the few edge rows its
frame needs from its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import checkpoint_root

# Largest side, in rows, that ``join_with_small`` broadcasts.
BROADCAST_ROW_LIMIT = 1_000_000


def join_with_small(left: DataFrame, right: DataFrame, on, how: str = "inner",
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``right`` only when a count proves it holds at most ``max_rows`` rows.

    Beyond the limit the join is left to Catalyst and adaptive execution,
    which shuffle both sides on the key and split skewed partitions.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def summarize(df: DataFrame, order: str, first: str, last: str) -> DataFrame:
    """Value of ``first`` at the smallest ``order`` and of ``last`` at the largest."""
    return df.agg(F.min_by(first, order).alias(f"first_{first}"),
                  F.max_by(last, order).alias(f"last_{last}"))


def group_multi_agg(df: DataFrame, keys: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Several aggregates per group, given as ``(column, function name)`` pairs.

    Pairs rather than a dict, so two aggregates of one column (``max`` and
    ``avg`` of age, say) both survive; each result is named ``function(column)``.
    """
    exprs = [getattr(F, fn)(col).alias(f"{fn}({col})") for col, fn in pairs]
    return df.groupBy(*keys).agg(*exprs)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name (case-insensitively) to ``schema``, casting each field.

    Extra columns are dropped; a missing field raises ``ValueError`` naming it.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing column(s) for record type: {', '.join(missing)}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def number_rows(df: DataFrame, order: list[str | Column], name: str = "pos", keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order``, which must be total, within each combination of ``keys``.

    Rows are cut into ranges sampled from the data, so neither clustered nor
    far-off values nor a key with most of the rows make one range large.  The
    sorted ranges are checkpointed; a row's number is its place in its range
    behind the rows its key has in earlier ranges, one small row per key and range.
    """
    checkpoint_root(df.sparkSession)
    by = [*keys, *order]
    ranged = (df.repartitionByRange(*by).sortWithinPartitions(*by)
              .withColumn("_range", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id()).checkpoint())
    sizes = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(key).alias(f"_key_{key}") for key in keys], F.col("_range").alias("_of"),
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = F.col("_range") == F.col("_of")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_key_{key}"))
    return (ranged.join(offsets, same).withColumn(name, F.col("_seq") + F.col("_offset") + 1)
            .drop("_range", "_seq", "_of", "_offset", *[f"_key_{key}" for key in keys]))


def moving_average(df: DataFrame, value: str, order: str, before: int = 1, after: int = 1,
                   result: str = "avg_value", rows_per_bucket: int = 1_000_000,
                   partition: tuple[str, ...] = ()) -> DataFrame:
    """Mean of the non-null ``value`` over the rows from ``before`` rows back to ``after`` ahead.

    Rows are taken in ascending ``order`` (unique within ``partition``) over
    the whole table, or within each ``partition`` key; the frame shrinks at
    both ends.  Rows are numbered densely, cut into buckets of
    ``rows_per_bucket`` positions, and each bucket also receives copies of
    the ``before`` last rows of the bucket ahead of it and the ``after``
    first rows of the one after it, so the window runs per bucket and no
    task holds a whole key.
    """
    keys = list(partition)
    size = max(rows_per_bucket, before + after, 1)
    numbered = number_rows(df, [order], "_pos", tuple(keys))
    slot = (F.col("_pos") - 1) % size
    home = F.floor((F.col("_pos") - 1) / size)
    # Every row goes to its own bucket; the first ``after`` rows of a bucket
    # also go to the bucket before, the last ``before`` rows to the one after.
    places = F.array(
        F.struct(home.alias("b"), F.lit(False).alias("c")),
        F.when(slot < after, F.struct((home - 1).alias("b"), F.lit(True).alias("c"))),
        F.when(slot >= size - before, F.struct((home + 1).alias("b"), F.lit(True).alias("c"))))
    rows = numbered.select("*", F.explode(F.filter(places, lambda p: p.isNotNull())).alias("_place"))
    frame = Window.partitionBy(*keys, "_place.b").orderBy("_pos").rowsBetween(-before, after)
    return (rows.withColumn(result, F.avg(value).over(frame))
            .where(~F.col("_place.c")).drop("_place", "_pos"))


def teenager_flag(age: Column) -> Column:
    """Age below 20; null when the age is null."""
    return age < 20


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner", strategy: str = "merge") -> DataFrame:
    """Join two large tables with an explicit shuffle strategy: ``merge`` (sort-merge) or ``shuffle_hash``.

    Both sides are shuffled on the key; adaptive execution still splits
    skewed partitions of a sort-merge join.
    """
    if strategy not in ("merge", "shuffle_hash"):
        raise ValueError("strategy must be 'merge' or 'shuffle_hash'")
    return left.hint(strategy).join(right, on, how)


def heavy_keys(df: DataFrame, on: list[str], parts: int) -> dict[int, int]:
    """Hashes of the keys that hold more than one ``parts``-th of the rows, and how many such parts they fill.

    One pass with a sketch finds them; there are fewer than ``parts``.
    """
    found = df.agg(F.count(F.lit(1)).alias("n"), F.expr(
        f"approx_top_k(xxhash64({', '.join(f'`{name}`' for name in on)}), {parts}, {16 * parts})").alias("top")).first()
    return {row["item"]: row["count"] * parts // found["n"] + 1 for row in found["top"] or [] if row["count"] * parts > found["n"]}


def join_hot(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", parts: int | None = None) -> DataFrame:
    """Join where a few keys may hold most rows of ``left``: their rows are dealt out to several tasks.

    Rows of a heavy key are split by a hash of all their columns, and the rows
    that ``right`` has for it are copied to each part.  ``how`` is any join that
    keeps no unmatched rows of ``right``.  ``left`` is read twice, so write it
    first if it is costly.  Adaptive execution splits plain joins by itself; this
    also holds where an aggregate or another join shares the shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("how must be inner, left, left_semi or left_anti")
    parts = parts or 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = heavy_keys(left, on, parts)
    if not heavy:
        return left.join(right, on, how)
    sizes = F.create_map(*[F.lit(item) for pair in heavy.items() for item in pair])
    copies = F.coalesce(F.try_element_at(sizes, F.xxhash64(*on)), F.lit(1))
    split = left.withColumn("_part", F.pmod(F.xxhash64(*left.columns), copies).cast("int"))
    copied = right.withColumn("_part", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
    return split.join(copied, [*on, "_part"], how).drop("_part")

