"""Keyed ``key,number`` messages: parsing, running means, leaderboards and exponential smoothing.

A payload is ``key,number[,ignored...]``: the key is the text before the
first comma, exactly as sent; the number is a plain decimal.  Payloads that
do not parse are dropped and counted.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.text import decimal_value
from tidemark.operators.relational import number_rows

ARRIVAL = ["msg_time", "topic_partition", "msg_offset"]


def key_value(value: Column) -> Column:
    """Struct ``(key, value)`` of a payload, or null when it does not parse."""
    parts = F.split(value, ",", 3)
    number = decimal_value(F.get(parts, 1))
    ok = value.isNotNull() & (F.size(parts) >= 2) & number.isNotNull()
    return F.when(ok, F.struct(F.get(parts, 0).alias("key"), number.alias("value")))


def parse_pairs(messages: DataFrame) -> DataFrame:
    """Messages with ``pair`` (null for a payload that does not parse)."""
    return messages.select("topic_partition", "msg_offset", "msg_time", key_value(F.col("value")).alias("pair"))


def kept_pairs(parsed: DataFrame, on_error: str = "drop") -> DataFrame:
    """The messages whose payload parsed, as flat ``key`` and ``value`` columns.

    ``on_error="drop"`` skips payloads that do not parse; ``"fail"`` fails the
    job at the first one, naming its partition and offset.
    """
    kept = F.col("pair").isNotNull()
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("unparseable payload at partition "),
                                         F.col("topic_partition").cast("string"), F.lit(" offset "),
                                         F.col("msg_offset").cast("string")))
        kept = kept | failure.isNull()
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where(kept).select("topic_partition", "msg_offset", "msg_time", "pair.key", "pair.value")


def parse_counts(parsed: DataFrame) -> DataFrame:
    """Numbers of kept and dropped payloads."""
    return parsed.agg(F.count("pair").alias("kept"),
                      F.count_if(F.col("pair").isNull()).alias("dropped"))


def running_mean(pairs: DataFrame) -> DataFrame:
    """Per key: number of values and their arithmetic mean."""
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))


def smooth_fold(values: Column, start: Column | float = 0.0, alpha: float = 0.5) -> Column:
    """Fold ``state = (1 - alpha) * state + alpha * v`` over an array of values, from ``start``.

    At ``alpha = 0.5`` this is ``(state + v) / 2`` exactly.
    """
    start = start if isinstance(start, Column) else F.lit(float(start))
    keep, take = F.lit(1.0 - alpha), F.lit(float(alpha))
    return F.aggregate(values, start, lambda acc, v: acc * keep + v * take)


def final_smoothed_state(pairs: DataFrame, alpha: float = 0.5, initial: float = 0.0) -> DataFrame:
    """Per key: number of values and the smoothed state after the last one, in arrival order."""
    _, states = smooth_scan(pairs, alpha=alpha, start_state=initial)
    return states.select("key", "n", F.col("state").alias("smoothed"))


SMOOTHED_SCHEMA = "topic_partition int, msg_offset long, key string, value double, smoothed double"
SMOOTHING_STATE = "state double, seen long"


def _smooth_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                  alpha: float = 0.5, start: float = 0.0) -> Iterator[pd.DataFrame]:
    """One key's messages of one micro-batch, in arrival order, continuing from its saved state."""
    s, seen = (state.get[0], state.get[1]) if state.exists else (start, 0)
    frame = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL, kind="stable")
    values = frame["value"].to_numpy(dtype=float)
    out = np.empty(len(values))
    for i, v in enumerate(values):
        s = s * (1.0 - alpha) + v * alpha
        out[i] = s
    state.update((s, seen + len(values)))
    yield pd.DataFrame({"topic_partition": frame["topic_partition"].to_numpy(),
                        "msg_offset": frame["msg_offset"].to_numpy(),
                        "key": frame["key"].to_numpy(), "value": values, "smoothed": out})


def smoothed_values(pairs: DataFrame, alpha: float = 0.5, start: float = 0.0) -> DataFrame:
    """Per key, the smoothed state after every message; keyed state lives in the state store.

    On a stream each micro-batch continues from the state the checkpoint
    holds, so a restarted query carries on exactly where it stopped.
    """
    smooth_fixed = functools.partial(_smooth_group, alpha=alpha, start=start)
    return pairs.groupBy("key").applyInPandasWithState(
        smooth_fixed, SMOOTHED_SCHEMA, SMOOTHING_STATE, "append", GroupStateTimeout.NoTimeout)


def after(state: Column, length: Column, fold: Column, alpha: float) -> Column:
    """The state behind a run of ``length`` values that fold to ``fold`` from 0, when ``state`` enters the run."""
    return state * F.pow(F.lit(1.0 - alpha), length) + fold


def entering_states(runs: DataFrame, starts: DataFrame, alpha: float, block: int) -> DataFrame:
    """The state that enters each run ``(key, run, length, fold)``: columns ``key, run, enters``.

    Runs form blocks of ``block`` runs, which are runs themselves, one level
    up.  Within a block the runs before each run are joined into one; the state
    that enters the block comes from the level above.  At the top, where every
    key has one block, it is the key's state in ``starts``.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    blocks = runs.withColumn("block", F.floor(F.col("run") / block))
    earlier = F.collect_list(F.struct("length", "fold")).over(
        Window.partitionBy("key", "block").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    nothing = F.struct(F.lit(0).cast("long").alias("length"), F.lit(0.0).alias("fold"))
    joined = F.aggregate(earlier, nothing, lambda a, r: F.struct(
        (a["length"] + r["length"]).alias("length"), after(a["fold"], r["length"], r["fold"], alpha).alias("fold")))
    blocks = blocks.withColumn("before", joined)
    if last < block:
        above = starts.select("key", F.lit(0).cast("long").alias("block"), F.col("state").alias("above"))
    else:
        whole = F.max_by(F.struct((F.col("before.length") + F.col("length")).alias("length"),
                                  after(F.col("before.fold"), F.col("length"), F.col("fold"), alpha).alias("fold")), "run")
        upper = blocks.groupBy("key", F.col("block").alias("run")).agg(whole.alias("w")).select("key", "run", "w.*")
        above = entering_states(upper, starts, alpha, block).withColumnsRenamed({"run": "block", "enters": "above"})
    return blocks.join(above, ["key", "block"]).select(
        "key", "run", after(F.col("above"), F.col("before.length"), F.col("before.fold"), alpha).alias("enters"))


def smooth_scan(pairs: DataFrame, initial: DataFrame | None = None, alpha: float = 0.5, start_state: float = 0.0,
                block: int = 64) -> tuple[DataFrame, DataFrame]:
    """Exponential smoothing of every message, distributed: ``(rows with smoothed, final state and count per key)``.

    ``state = (1 - alpha) state + alpha v`` is a linear recurrence, so it splits
    into runs: each key's messages are numbered in arrival order and cut into
    runs of ``block``.  A message's value is the fold from the beginning of its
    run plus what is left of the state that entered it
    (:func:`entering_states`).  Nothing is cut off, and no task holds a key.
    ``initial`` holds ``(key, state)`` to continue from, ``start_state`` otherwise.
    """
    numbered = number_rows(pairs, ARRIVAL, "_place", ("key",)).withColumn("run", F.floor((F.col("_place") - 1) / block))
    in_run = Window.partitionBy("key", "run").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    rows = numbered.withColumn("_fold", smooth_fold(F.collect_list("value").over(in_run), 0.0, alpha))
    runs = rows.groupBy("key", "run").agg(F.count(F.lit(1)).alias("length"), F.max_by("_fold", "_place").alias("fold"))
    starts = runs.select("key").distinct()
    if initial is not None:
        starts = starts.join(initial.select("key", "state"), "key", "left")
    else:
        starts = starts.withColumn("state", F.lit(None).cast("double"))
    starts = starts.select("key", F.coalesce("state", F.lit(float(start_state))).alias("state"))
    entering = entering_states(runs, starts, alpha, block)
    in_run_place = (F.col("_place") - 1) % block + 1
    out = (rows.join(entering, ["key", "run"]).withColumn("smoothed", after(F.col("enters"), in_run_place, F.col("_fold"), alpha))
           .drop("run", "enters", "_place", "_fold"))
    last = runs.join(entering, ["key", "run"]).groupBy("key").agg(
        F.sum("length").alias("n"), F.max_by(F.struct("enters", "length", "fold"), "run").alias("l"))
    return out, last.select("key", after(F.col("l.enters"), F.col("l.length"), F.col("l.fold"), alpha).alias("state"), "n")
