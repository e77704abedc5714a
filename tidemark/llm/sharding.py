"""Sharding by balanced label propagation.

Documents start in pseudo-random shards.  In every round each link, here the
equality of texts, points to the open shard that holds most of its documents,
and the others want to move there.  A shard accepts what its capacity quota
leaves room for; a full shard closes.  A link larger than a shard keeps what a
closed one has and fills several.  Documents without links are the filler: they
take no quota and go last, to wherever shards are short.

The law is ``rows``: shard counts differ by one at most.  Only counts per shard
reach the caller, and no text is shuffled to find the shards.  Null texts have no
bytes and link to empty ones, repeated rows are placed one by one, and an empty
table gives no rows.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import numbered, running_totals, text_or_empty, written
from tidemark.tables import read_table

SHARDS = 16
# Rounds in a row without fewer wishes to move after which the shards are as good as they get.
PATIENCE = 4


def by_shard(values: list, index: Column) -> Column:
    """The entry of ``values``, one per shard, that ``index`` points to."""
    return F.get(F.array(*[F.lit(value) for value in values]), index)


def even_quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def accepted_shares(wishes: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """Which share of the documents that want to enter each shard it can take, given that accepted ones leave room behind."""
    shares = [1.0] * len(room)
    for _ in range(20):
        left = [sum(n * shares[to] for (at, to), n in wishes.items() if at == shard) for shard in range(len(room))]
        asked = [sum(n for (_, to), n in wishes.items() if to == shard) for shard in range(len(room))]
        shares = [min(1.0, max(0.0, room[s] + left[s]) / asked[s]) if asked[s] else 1.0 for s in range(len(room))]
    return shares


def propagate(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Move linked documents (``row_id, link, shard``) towards their links' shards until none wants to move, or no fewer do."""
    shards = len(quotas)
    fewest, since = None, 0
    for turn in count():
        counts = {row["shard"]: row["count"] for row in linked.groupBy("shard").count().collect()}
        room = [quotas[shard] - counts.get(shard, 0) for shard in range(shards)]
        is_open = by_shard([free > quotas[shard] // 1000 for shard, free in enumerate(room)], F.col("shard"))
        held = linked.groupBy("link", "shard").count()
        votes = (held.groupBy(F.col("link").alias("_link"))
                 .agg(F.max_by("shard", F.when(is_open, F.struct("count", "shard"))).alias("wanted"), F.sum("count").alias("members")))
        # A link's documents move together and leave full shards too, unless they would fill a shard.
        whole = F.col("members") < min(quotas)
        moving = linked.join(votes, F.col("link") == F.col("_link")).withColumn("wanted", F.when(is_open | whole, F.col("wanted")))
        moving = written(moving.drop("_link"), "shard-votes")
        wishes = {(row["shard"], row["wanted"]): row["count"]
                  for row in moving.where("wanted != shard").groupBy("shard", "wanted").count().collect()}
        wanting = sum(wishes.values())
        since = 0 if fewest is None or wanting < fewest else since + 1
        fewest = wanting if fewest is None else min(fewest, wanting)
        if not wishes or since == PATIENCE:
            break
        share = by_shard(accepted_shares(wishes, room), F.col("wanted"))
        draw = F.when(whole, F.xxhash64(F.lit(turn), "link")).otherwise(F.xxhash64(F.lit(turn), "row_id"))
        moves = (F.col("wanted") != F.col("shard")) & (F.pmod(draw, F.lit(1 << 20)) < share * (1 << 20))
        linked = moving.select("row_id", "link", F.when(moves, F.col("wanted")).otherwise(F.col("shard")).alias("shard"))
    return linked


def even_out(placed: DataFrame, quotas: list[int]) -> DataFrame:
    """Final ``shard`` and ``slot``: what exceeds a shard's quota moves, filler first, into those below theirs."""
    shards = len(quotas)
    ordered = running_totals(placed.withColumn("one", F.lit(1)), ["shard", "is_filler", "link", "row_id"], "one", "place", "shard-places")
    counts = {row["shard"]: row["count"] for row in placed.groupBy("shard").count().collect()}
    counts = [counts.get(shard, 0) for shard in range(shards)]
    begins = [0, *accumulate(counts)]
    over = [0, *accumulate(max(0, n - quota) for n, quota in zip(counts, quotas))]
    short = [0, *accumulate(max(0, quota - n) for n, quota in zip(counts, quotas))]
    place = F.col("place") - by_shard(begins[:-1], F.col("shard"))
    stays = place < by_shard(quotas, F.col("shard"))
    rank = place - by_shard(quotas, F.col("shard")) + by_shard(over[:-1], F.col("shard"))    # among all that move
    moved_to = sum((F.when(rank >= bound, 1).otherwise(0) for bound in short[1:]), F.lit(0))
    moved_slot = by_shard([min(n, quota) for n, quota in zip(counts, quotas)], moved_to) + rank - by_shard(short[:-1], moved_to)
    return (ordered.withColumn("final", F.when(stays, F.col("shard")).otherwise(moved_to).cast("int"))
            .withColumn("slot", F.when(stays, place).otherwise(moved_slot).cast("long"))
            .drop("shard", "place", "one", "is_filler", "link").withColumnRenamed("final", "shard"))


def place_rows(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, a written table with unique ``row_id`` and a ``link`` that equal texts share."""
    total = rows.count()
    quotas = even_quotas(total, shards)
    start = F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int")
    several = rows.groupBy(F.col("link").alias("_link")).count().where("count > 1").select("_link")
    linked = written(rows.join(several, F.col("link") == F.col("_link"), "left_semi").select("row_id", "link", start.alias("shard")), "linked")
    moved = propagate(linked, quotas).select(F.col("row_id").alias("_row_id"), F.col("shard").alias("_shard"))
    placed = (rows.join(moved, F.col("row_id") == F.col("_row_id"), "left")
              .withColumn("is_filler", F.col("_shard").isNull())
              .withColumn("shard", F.coalesce("_shard", start)).drop("_row_id", "_shard"))
    return even_out(written(placed, "placed"), quotas)


def shard_documents(docs: DataFrame, shards: int = SHARDS, row_id: Column | None = None) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, which replace columns of these names."""
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    rows = numbered(docs, row_id, "numbered-documents")
    places = place_rows(written(rows.select("row_id", F.xxhash64(text_or_empty("row.text")).alias("link")), "shard-rows"), shards)
    return rows.join(places, "row_id").select(*[f"row.`{name}`" for name in kept], "shard", "slot")


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of the ``documents`` table."""
    text = text_or_empty()
    rows = written(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.monotonically_increasing_id().alias("row_id")), "shard-rows")
    return place_rows(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
