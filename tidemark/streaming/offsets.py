"""Exactly one delivery of every message, with state that grows with the gaps, not with the messages.

A topic numbers the messages of a partition, so what has been seen of it is a
few runs of offsets.  A message is new if its offset lies in no run; a copy is
dropped however late it comes, and a late message fills its gap, which joins the
runs on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets whose runs form one state row, so that a busy partition is worked on in several tasks.
OFFSETS_PER_STATE = 1 << 18


def unseen(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which of ``offsets`` lie in no run and come for the first time; ``runs`` has a row ``(first, last)`` for each, in order."""
    is_first = np.zeros(len(offsets), dtype=bool)
    is_first[np.unique(offsets, return_index=True)[1]] = True
    if len(runs):
        before = np.searchsorted(runs[:, 0], offsets, side="right") - 1
        is_first &= (before < 0) | (offsets > runs[before, 1])
    return is_first


def with_offsets(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``runs`` with further ``offsets``, none of which they hold; runs that touch become one."""
    offsets = np.sort(offsets)
    both = np.concatenate([runs, np.column_stack([offsets, offsets])])
    both = both[np.argsort(both[:, 0], kind="stable")]
    begins = np.flatnonzero(np.concatenate([[True], both[1:, 0] > both[:-1, 1] + 1]))
    return np.column_stack([both[begins, 0], both[np.append(begins[1:], len(both)) - 1, 1]])


def _new_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    runs = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for batch in batches:
        offsets = batch["msg_offset"].to_numpy(dtype=np.int64)
        is_new = unseen(runs, offsets)
        if is_new.any():
            runs = with_offsets(runs, offsets[is_new])
            yield batch[is_new]
    state.update((runs.tobytes(),))


def _as_text(name: str, kind: str) -> Column:
    return (F.unix_micros(name) if kind == "timestamp" else F.col(name)).cast("string").alias(name)


def _from_text(name: str, kind: str) -> Column:
    return (F.timestamp_micros(F.col(name).cast("long")) if kind == "timestamp" else F.col(name).cast(kind)).alias(name)


def first_deliveries(messages: DataFrame) -> DataFrame:
    """A stream's rows without redelivered copies, told by ``topic_partition`` and ``msg_offset``, which are never null.

    The other columns may be anything that text can hold: they pass through
    Python as text, which keeps nulls and large numbers exact.
    """
    keys = ["topic_partition", "msg_offset"]
    others = [(name, kind) for name, kind in messages.dtypes if name not in keys]
    stretch = F.floor(F.col("msg_offset") / OFFSETS_PER_STATE).alias("_stretch")
    rows = messages.select(*keys, stretch, *[_as_text(*column) for column in others])
    kept = rows.groupBy("topic_partition", "_stretch").applyInPandasWithState(
        _new_rows, rows.schema, "runs binary", "append", GroupStateTimeout.NoTimeout)
    places = dict(others)
    return kept.select(*[_from_text(name, places[name]) if name in places else F.col(name) for name in messages.columns])


def offset_runs(messages: DataFrame) -> DataFrame:
    """Unbroken runs of offsets: ``topic_partition, first_offset, last_offset, rows, first_time, last_time``.

    ``rows`` counts copies too.
    """
    offset = F.col("msg_offset")
    each = messages.groupBy("topic_partition", offset.alias("first_offset"), offset.alias("last_offset")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time"))
    return merge_runs(each)


def merge_runs(runs: DataFrame) -> DataFrame:
    """Make one of all runs that overlap or touch: within stretches of offsets first, so that only few meet in one task."""
    stretch = F.floor(F.col("first_offset") / OFFSETS_PER_STATE)
    return _joined_runs(_joined_runs(runs.withColumn("_stretch", stretch), "_stretch").drop("_stretch"))


def _joined_runs(runs: DataFrame, *within: str) -> DataFrame:
    keys = ["topic_partition", *within]
    order = Window.partitionBy(*keys).orderBy("first_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first_offset") > reached + 1), F.col("first_offset"))
    marked = runs.withColumn("_begins", begins).withColumn(
        "_begins", F.last("_begins", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "_begins").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("rows").alias("rows"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")).drop("_begins")


def not_in_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """The messages whose offset lies in none of ``runs``, a batch table; ``messages`` may be a stream.

    Runs are cut at the stretches they cross, so that messages join on their stretch.
    """
    stretch = lambda offset: F.floor(F.col(offset) / OFFSETS_PER_STATE)
    held = (runs.select(F.col("topic_partition").alias("_partition"), "first_offset", "last_offset",
                        F.explode(F.sequence(stretch("first_offset"), stretch("last_offset"))).alias("_stretch"))
            .groupBy("_partition", "_stretch").agg(F.collect_list(F.struct("first_offset", "last_offset")).alias("_held")))
    offset = F.col("msg_offset")
    is_held = F.exists("_held", lambda run: offset.between(run["first_offset"], run["last_offset"]))
    joined = messages.join(held, (F.col("topic_partition") == F.col("_partition")) & (stretch("msg_offset") == F.col("_stretch")), "left")
    return joined.where(~F.coalesce(is_held, F.lit(False))).drop("_partition", "_stretch", "_held")
