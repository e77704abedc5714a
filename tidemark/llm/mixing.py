"""Mixing sources to target weights along a curriculum.

Every source has a weight, which sets how many words the whole mix takes from
it, and a schedule, which says how its share moves while training goes on.  The
integral of the schedule is the source's cumulative demand for words; its
inverse gives every document the training position at which the demand reaches
it.  A source whose demand exceeds its words is read again, at most
``MAX_REPEATS`` times, and what falls behind the end of training is not taken.

Null texts have no words, null sources form one source that sorts last, and
repeated rows are mixed one by one.  An empty table gives no rows.  Columns
other than those named are ignored or, in ``mix_documents``, carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import WORD, numbered, running_totals, text_or_empty, written
from tidemark.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Binary logarithm of the share of a source's target up to which documents count as small.
SMALL_SHARE = -6

# Relative share of a source at the start and at the end of training, by the place of its weight; linear between.
SCHEDULES = ((1.0, 1.0), (1.5, 0.5), (0.5, 1.5))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its words, the words the mix should take, and its place in the weight list.

    ``sizes`` has ``source`` and ``size``.  Sources by code point, null last,
    take the weights in turn and share the sum of all sizes.  No target exceeds
    ``max_repeats`` times its source; sources at that limit are the ones with
    the least words for their weight, so one pass in that order finds where the
    limit stops to bind and at which level the others share the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("turn", F.pmod(place, F.lit(len(weights))))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn"))
    limit = (F.col("source_size") * max_repeats).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / left
    sources = sources.withColumn("level", level)
    free = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), F.col("source").isNotNull(), "source", "level"))
    shared = F.min(free).over(everything)["level"]
    return sources.select("source", "source_size", "turn",
                          F.least("limit", F.coalesce(shared * F.col("weight"), F.col("limit"))).alias("target"))


def position_of(demand: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a linear schedule from ``start`` to ``end`` has asked for the share ``demand`` of its words.

    Solves ``start t + (end - start) t**2 / 2 = demand (start + end) / 2`` for t.
    """
    asked = demand * (start + end)
    return asked / (start + F.sqrt(start * start + (end - start) * asked))


def plan_mix(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target``, ``taken`` and its training ``positions``.

    ``docs``, a written table, has ``doc_id``, ``source``, ``size`` and ``draw``,
    a pseudo-random number fixed by the row that orders a source's documents.
    Documents that are large against their source's target come last: where the
    demand ends between two documents, these are then small ones.
    """
    targets = source_targets(docs)
    # Where each source's words begin when all sources stand one after another, in the order of the running total.
    begins = F.coalesce(F.sum("source_size").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    targets = targets.withColumn("begins", begins).withColumnRenamed("source", "_source")
    placed = docs.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    share = F.when((F.col("size") > 0) & (F.col("target") > 0), F.log2(F.col("size") / F.col("target")))
    placed = placed.withColumn("bulk", F.greatest(F.ceil(share), F.lit(SMALL_SHARE)))
    placed = running_totals(placed, ["source", "bulk", "draw", "doc_id", "size"], "size", "words_before", "mix")
    schedule = F.get(F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in SCHEDULES]), F.col("turn"))
    first = F.col("words_before") - F.col("begins")
    passes = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: first + k * F.col("source_size"))
    # A copy counts as taken when the larger part of it lies before the end of the source's demand.
    taken = F.filter(passes, lambda at: at + F.col("size") / 2 <= F.col("target"))
    positions = F.transform(taken, lambda at: position_of(at / F.col("target"), schedule["start"], schedule["end"]))
    positions = F.when(F.col("size") > 0, positions).otherwise(F.array().cast("array<double>"))
    return (placed.withColumn("positions", positions)
            .withColumn("taken", F.size("positions") * F.col("size"))
            .drop("words_before", "begins", "turn", "bulk"))


def sized(docs: DataFrame, *more: str) -> DataFrame:
    """The narrow columns the plan needs, and ``more``, written: words are counted once."""
    text = text_or_empty()
    return written(docs.select(*more, "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                               F.xxhash64("doc_id", text).alias("draw")), "document-sizes")


def mix_documents(docs: DataFrame, row_id: Column | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs``, once for each time they are taken, sorted by training position."""
    rows = numbered(docs, row_id, "numbered-documents")
    sizes = sized(rows.select("row_id", "row.doc_id", "row.source", "row.text"), "row_id")
    turns = plan_mix(sizes).select("row_id", F.explode("positions").alias("position"))
    placed = rows.join(turns, "row_id")
    return placed.repartitionByRange("position", "row_id").sortWithinPartitions("position", "row_id").select("row.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when the mix takes each document of the ``documents`` table, by first position."""
    plan = plan_mix(sized(read_table(spark, folder, "documents")))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
