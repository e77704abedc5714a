"""Prefix trie of conversations: which conversations begin with the same turns, and how much text that saves.

A node stands for a distinct sequence of first turns; conversations that begin
with it are its members.  Turn ids lie side by side in positional columns, so one
ROLLUP over these columns aggregates all prefixes together, and ``grouping_id``
says how many turns a group holds.  Such a block has room for ``LEVELS`` depths.
Longer conversations go on in further blocks, keyed by the node at which the
block before ended.

The smallest conv_id of a node names it together with its depth.  A conversation
therefore owns the nodes of its own path from some depth on, and shares the turns
before that with a smaller one.  Sums over whole subtrees follow from what each
conversation owns and shares, in a second ROLLUP over the same columns.

Turns are taken by ``turn`` (null first), then by role and a hash of the text.
Null roles and texts are empty.  Repeated rows are turns of their own.  Rows
without a conv_id belong to no conversation and are left out.  Turns are 128-bit
hashes from the first step on, so long texts cost one pass and no shuffle.  An
empty table gives no nodes, other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.rows import text_or_empty, written
from tidemark.operators.relational import number_rows

LEVELS = 8
# Blocks, or groups of blocks, that are joined into one group of the next level.
FAN_OUT = 64
# Span of conv_ids whose list one row holds.
IDS_AT_ONCE = 512

TURNS = [f"t{i}" for i in range(1, LEVELS)]


def digest(value: Column) -> Column:
    """128 bits that name ``value``."""
    return F.unhex(F.md5(value))


def turn_blocks(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id, block, turns``: up to ``LEVELS`` turns a row, each with ``hash`` and ``n_bytes``.

    The last block of a conversation always has room left, so that every depth,
    the full length included, lies in some block.
    """
    role, text = text_or_empty("role"), text_or_empty()
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("n_bytes"),
        digest(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("hash"))
    order = [F.col("turn").asc_nulls_first(), "role", "hash"]
    numbered = number_rows(written(rows, "turns"), order, "place", ("conv_id",))
    blocks = numbered.groupBy("conv_id", F.floor((F.col("place") - 1) / LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", "n_bytes"))).alias("turns"))
    blocks = written(blocks, "turn-blocks")
    full = blocks.groupBy("conv_id").agg(F.max_by(F.struct("block", F.size("turns").alias("n")), "block").alias("last"))
    following = full.where(F.col("last.n") == LEVELS).select("conv_id", (F.col("last.block") + 1).alias("block"))
    if members is not None:
        silent = members.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(full, "conv_id", "left_anti")
        following = following.unionByName(silent.withColumn("block", F.lit(0).cast("long")))
    return blocks.unionByName(following.withColumn("turns", F.array().cast(blocks.schema["turns"].dataType)))


def before_blocks(blocks: DataFrame) -> DataFrame:
    """What lies before each block: ``conv_id, block, start, bytes_before, last_bytes``.

    ``blocks`` has ``conv_id, block, digest, n_bytes, last_bytes``.  ``start``
    names the node that the block continues.  ``FAN_OUT`` blocks form a group,
    which is a block itself one level up; what lies before the group comes from there.
    """
    deepest = blocks.agg(F.max("block")).first()[0] or 0
    earlier = Window.partitionBy("conv_id", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    grouped = blocks.withColumn("group", F.floor(F.col("block") / FAN_OUT))
    within = grouped.select("conv_id", "group", "block", F.collect_list("digest").over(earlier).alias("digests"),
                            F.sum("n_bytes").over(earlier).alias("n_bytes"), F.last("last_bytes").over(earlier).alias("last_bytes"))
    if deepest < FAN_OUT:
        above = {"start": F.lit(b""), "bytes_before": F.lit(0).cast("long"), "last_bytes": F.lit(0).cast("long")}
    else:
        upper = grouped.groupBy("conv_id", "group").agg(
            digest(joined(F.transform(F.array_sort(F.collect_list(F.struct("block", "digest"))), lambda b: b["digest"]))).alias("digest"),
            F.sum("n_bytes").alias("n_bytes"), F.max_by("last_bytes", "block").alias("last_bytes"))
        found = before_blocks(upper.withColumnRenamed("group", "block"))
        found = found.select("conv_id", F.col("block").alias("group"), F.struct("start", "bytes_before", "last_bytes").alias("above"))
        within = within.join(found, ["conv_id", "group"])
        above = {name: F.col(f"above.{name}") for name in ("start", "bytes_before", "last_bytes")}
    return within.select("conv_id", "block", digest(F.concat(above["start"], joined(F.col("digests")))).alias("start"),
                         (above["bytes_before"] + F.coalesce("n_bytes", F.lit(0))).alias("bytes_before"),
                         F.coalesce("last_bytes", above["last_bytes"]).alias("last_bytes"))


def joined(parts: Column) -> Column:
    """An array of binaries as one."""
    return F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part))


def positional(blocks: DataFrame) -> DataFrame:
    """One column per turn of a block, with the node at which the block starts and the bytes before each depth."""
    hashes = F.transform("turns", lambda turn: turn["hash"])
    before = before_blocks(blocks.select(
        "conv_id", "block", digest(joined(hashes)).alias("digest"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda total, turn: total + turn["n_bytes"]).alias("n_bytes"),
        F.coalesce(F.try_element_at("turns", F.lit(-1))["n_bytes"], F.lit(0)).alias("last_bytes")))
    return blocks.join(before, ["conv_id", "block"]).select(
        "conv_id", "block", "start", "bytes_before", "last_bytes", F.size("turns").alias("n_turns"),
        *[F.get("turns", F.lit(i))["hash"].alias(name) for i, name in enumerate(TURNS)],
        F.transform("turns", lambda turn: turn["n_bytes"]).alias("sizes"))


def by_prefix(blocks: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    """Aggregate all members of every node: its ``node`` id, ``block``, ``level`` within it, and the SQL aggregates named."""
    path = ", ".join(f"coalesce({name}, X'')" for name in TURNS)
    listed = ", ".join(f"{expression} AS {name}" for name, expression in aggregates.items())
    rolled = blocks.sparkSession.sql(
        f"SELECT block, start, {', '.join(TURNS)}, {LEVELS - 1} - bit_count(grouping_id()) AS level, {listed} "
        f"FROM {{blocks}} GROUP BY block, start, ROLLUP ({', '.join(TURNS)})", blocks=blocks)
    # At deeper levels, conversations that ended before are grouped under a null turn.
    reached = (F.col("level") == 0) | F.get(F.array(*TURNS), F.col("level") - 1).isNotNull()
    return rolled.where(reached).select(
        F.expr(f"unhex(md5(concat(start, {path})))").alias("node"), "block", "level",
        (F.col("block") * LEVELS + F.col("level")).alias("depth"), *aggregates)


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all prefixes of ``conversations(conv_id, turn, role, text)``, and where each conversation ends.

    Nodes have ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, and over their subtree, themselves included,
    ``n_leaves`` and ``saved_bytes``: text that need not be stored or computed
    again because another conversation begins alike.  Ends have ``conv_id``,
    ``node_conv_id`` and ``depth``.  ``members(conv_id)`` may name conversations without turns.
    """
    blocks = written(positional(turn_blocks(conversations, members)), "prefix-blocks")
    nodes = written(by_prefix(blocks, {"conv_id": "min(conv_id)", "longest": "max(n_turns)"}), "prefix-nodes")
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owns_from"), F.bool_or(F.col("longest") == F.col("level")).alias("has_leaf"))
    blocks = blocks.join(owned, "conv_id", "left")
    # Where a conversation parts from all smaller ones, or ends if it never does.
    is_last = F.col("n_turns") < LEVELS
    parts = F.col("owns_from") - 1
    level = F.when(F.col("owns_from").isNull() & is_last, F.col("n_turns")).when(F.floor(parts / LEVELS) == F.col("block"), parts % LEVELS)
    size = F.aggregate(F.slice("sizes", 1, F.col("level")), F.lit(0).cast("long"), lambda total, n: total + n)
    path = F.slice(F.array(*TURNS), F.lit(1), F.col("level"))
    parting = blocks.withColumn("level", level.cast("int")).where("level IS NOT NULL").select(
        "conv_id", (F.col("bytes_before") + size).alias("shared"), digest(F.concat("start", joined(path))).alias("node"))
    # Written with the join as its last step: most conversations may part at one node, whose rows adaptive execution can then split.
    parting = written(written(parting, "partings").join(nodes.select("node", F.col("conv_id").alias("met")), "node").drop("node"), "met-conversations")
    blocks = written(blocks.join(parting, "conv_id", "left").withColumn("has_leaf", F.coalesce("has_leaf", F.lit(False)))
                     .withColumn("shared", F.coalesce("shared", F.lit(0))), "owned-blocks")
    before = ["bytes_before - last_bytes", *[" + ".join(["bytes_before", *[f"get(sizes, {j})" for j in range(i)]]) for i in range(LEVELS - 1)]]
    aggregates = {"first": "min(struct(conv_id, owns_from, met))", "n_convs": "count(*)", "n_leaves": "count_if(has_leaf)"}
    for i in range(LEVELS):
        aggregates[f"saved_{i}"] = f"sum(if(n_turns >= {i}, greatest(shared - ({before[i]}), 0), 0))"
        aggregates[f"children_{i}"] = f"count_if(n_turns > {i} AND owns_from <= block * {LEVELS} + {i + 1})"
    whole = by_prefix(blocks, aggregates)
    at_level = lambda name: F.get(F.array(*[F.col(f"{name}_{i}") for i in range(LEVELS)]), F.col("level"))
    parent = F.when(F.col("first.owns_from") < F.col("depth"), F.col("first.conv_id")).otherwise(F.col("first.met"))
    trie = whole.select("first.conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", at_level("children").alias("n_children"),
                        "n_leaves", at_level("saved").alias("saved_bytes"))
    depth = F.col("block") * LEVELS + F.col("n_turns")
    ends = blocks.where(is_last).select(
        "conv_id", F.when(F.col("owns_from") <= depth, F.col("conv_id")).otherwise(F.col("met")).alias("node_conv_id"), depth.alias("depth"))
    return trie, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``node_conv_id, depth, ends_sha256``: SHA-256 of the conv_ids that end at each node, ascending and comma-joined.

    Thousands of equal conversations may end at one node, so their ids are listed
    in spans first, and then hashed span by span without holding the whole list.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for conv_id, depth, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if (conv_id, depth) != node:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (conv_id, depth), hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
            done = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, sha.hexdigest())))], schema)

    schema = pa.schema([("node_conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    span = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("span")
    spans = ends.groupBy("node_conv_id", "depth", span).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = spans.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "span")
    return ordered.select("node_conv_id", "depth", "ids").mapInArrow(hashed, "node_conv_id long, depth long, ends_sha256 string")


def prefix_trie_report(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie, with a digest of the conversations that end there."""
    trie, ends = prefix_trie(conversations, members)
    digests = end_digests(ends).select(F.col("node_conv_id").alias("conv_id"), "depth", "ends_sha256")
    return trie.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
