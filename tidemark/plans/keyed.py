"""Keyed-topic jobs: parse ``key,number`` messages, keep running means and smoothed state per key.

Streaming jobs read the landed ``keyed_messages`` topic as a stream, run
until caught up, keep checkpoints and outputs under a new run folder of the
checkpoint root, and return their final result; a rerun with the same run
folder resumes from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import number_rows
from tidemark.plans.edits import MetricRun
from tidemark.session import run_folder
from tidemark.sources.topics import TopicSource, distinct_messages, read_topic, read_topic_batch
from tidemark.streaming import keyed as kv
from tidemark.streaming import sinks
from tidemark.streaming.levels import LevelledTable
from tidemark.streaming.offsets import not_in_runs, offset_runs

KEYED_TOPIC = "keyed_messages"


def keyed_source(folder: str) -> TopicSource:
    """The landed keyed topic of a table folder."""
    return TopicSource(folder=folder, table=KEYED_TOPIC)


def pair_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Distinct messages of the keyed topic with their parsed pair (null when unparseable)."""
    return kv.parse_pairs(distinct_messages(read_topic(spark, source)))


def parse_key_values_stream(spark: SparkSession, source: TopicSource, run: MetricRun) -> DataFrame:
    """Stream the topic into a table of kept pairs, recording kept and dropped counts per micro-batch."""
    parsed = pair_stream(spark, source)
    pairs, counts = f"{run.root}/pairs", f"{run.root}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kv.kept_pairs(batch).write.mode("overwrite").parquet(sinks.batch_folder(pairs, batch_id))
        kv.parse_counts(batch).write.mode("overwrite").parquet(sinks.batch_folder(counts, batch_id))
        batch.unpersist()

    sinks.run_until_caught_up(parsed.writeStream.outputMode("append").foreachBatch(write), run.checkpoint("pairs"))
    return sinks.all_batches(spark, pairs, kv.kept_pairs(parsed).schema).drop("batch_id")


def parse_key_values(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Kept ``(key, value)`` pairs of the keyed topic, streamed, with dropped payloads counted."""
    return parse_key_values_stream(spark, keyed_source(folder), run or MetricRun(run_folder(spark, "key-values")))


def dropped_payloads(spark: SparkSession, run: MetricRun) -> DataFrame:
    """Kept and dropped payload counts over all micro-batches of a parse run."""
    counts = spark.read.parquet(f"{run.root}/counts")
    return counts.agg(F.sum("kept").alias("kept"), F.sum("dropped").alias("dropped"))


def running_mean(spark: SparkSession, folder: str, run: MetricRun | None = None,
                 source: TopicSource | None = None) -> DataFrame:
    """Per-key mean of all values, the full result written at every trigger."""
    run = run or MetricRun(run_folder(spark, "running-mean"))
    means = kv.running_mean(kv.kept_pairs(pair_stream(spark, source or keyed_source(folder))))
    sinks.run_until_caught_up(
        means.writeStream.outputMode("complete").foreachBatch(sinks.snapshot_writer(run.snapshots)),
        run.checkpoint("snapshot"))
    return sinks.latest_snapshot(spark, run.snapshots, means.schema)


def mean_leaderboard(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Keys ranked by running mean, highest first (ties by key); the sorted board is rewritten each trigger."""
    run = run or MetricRun(run_folder(spark, "mean-leaderboard"))
    means = kv.running_mean(kv.kept_pairs(pair_stream(spark, keyed_source(folder))))
    write = sinks.snapshot_writer(run.snapshots)

    def board(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ranked = number_rows(batch, [F.col("mean").desc(), F.col("key").asc()], "rank")
        write(ranked.select(F.col("rank").cast("int").alias("rank"), "key", "mean").orderBy("rank"), batch_id)
        batch.unpersist()

    sinks.run_until_caught_up(means.writeStream.outputMode("complete").foreachBatch(board),
                              run.checkpoint("snapshot"))
    schema = spark.createDataFrame([], "rank int, key string, mean double").schema
    return sinks.latest_snapshot(spark, run.snapshots, schema).orderBy("rank")


def newest_states(states: DataFrame) -> DataFrame:
    """The last state of every key of ``(key, state, batch)``."""
    return states.groupBy("key").agg(F.max_by("state", "batch").alias("state"), F.max("batch").alias("batch"))


def backfilled(spark: SparkSession, run: MetricRun, table: str) -> DataFrame | None:
    """A table that :func:`backfill_smoothed_values` left in the run folder, or None if the run began as a stream."""
    try:
        return spark.read.parquet(f"{run.root}/backfill/{table}")
    except AnalysisException as exc:
        if sinks.nothing_written(exc):
            return None
        raise


def smoothed_values_stream(spark: SparkSession, source: TopicSource, run: MetricRun) -> DataFrame:
    """Smooth every message of the topic; each micro-batch is one distributed scan.

    The keyed state is a levelled table under the run folder, to which every
    micro-batch adds the keys it touched.  Batch ``N`` continues from the state
    that the batches before it left, so a replayed batch recomputes the same rows
    and a restarted query carries on exactly where it stopped.  After a backfill
    of the same run, the stream leaves out the messages that it held and goes on
    from its state.
    """
    messages = distinct_messages(read_topic(spark, source))
    done, seeds = backfilled(spark, run, "offsets"), backfilled(spark, run, "state")
    if done is not None:
        messages = not_in_runs(messages, done)
    out, states = f"{run.root}/smoothed", LevelledTable(f"{run.root}/state", newest_states)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()     # read more than once; each time would go through the offsets' state again
        known = [table for table in (seeds, states.read(spark, before=batch_id)) if table is not None]
        previous = newest_states(reduce(DataFrame.unionByName, known)) if known else None
        rows, new_states = kv.smooth_scan(batch, previous)
        rows.select("topic_partition", "msg_offset", "key", "value", "smoothed") \
            .write.mode("overwrite").parquet(sinks.batch_folder(out, batch_id))
        states.add(new_states.select("key", "state", F.lit(batch_id).cast("long").alias("batch")), batch_id)
        batch.unpersist()

    pairs = kv.kept_pairs(kv.parse_pairs(messages))
    sinks.run_until_caught_up(pairs.writeStream.outputMode("append").foreachBatch(step), run.checkpoint("smoothed"))
    schema = spark.createDataFrame([], kv.SMOOTHED_SCHEMA).schema
    return sinks.all_batches(spark, out, schema).select(*schema.fieldNames())


def backfill_smoothed_values(messages: DataFrame, run: MetricRun) -> DataFrame:
    """Smooth all ``messages`` of a finished table in one batch job, from which the stream of the same run can go on.

    Leaves the last state of every key and the runs of offsets that it held.  The
    run folder must be new; a failed backfill starts again in another one.
    """
    spark = messages.sparkSession
    rows, states = kv.smooth_scan(kv.kept_pairs(kv.parse_pairs(distinct_messages(messages))))
    out = f"{run.root}/smoothed/batch_id=-1"
    rows.select("topic_partition", "msg_offset", "key", "value", "smoothed").write.parquet(out)
    states.select("key", "state", F.lit(-1).cast("long").alias("batch")).write.parquet(f"{run.root}/backfill/state")
    offset_runs(messages).write.parquet(f"{run.root}/backfill/offsets")
    return spark.read.schema(kv.SMOOTHED_SCHEMA).parquet(out)


def smoothed_values_backfill(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """The smoothed value of every message of the whole keyed table, by one batch job."""
    return backfill_smoothed_values(read_topic_batch(spark, folder, KEYED_TOPIC), run or MetricRun(run_folder(spark, "smoothed-backfill")))


def smoothed_values_with_state(spark: SparkSession, source: TopicSource, run: MetricRun) -> DataFrame:
    """Smoothing with per-key state in the streaming state store, for small, frequent micro-batches.

    One query keeps the offsets seen and lands each pair once; the next keeps the
    smoothed states, since a query can hold only one such state.
    """
    pairs = kv.kept_pairs(pair_stream(spark, source))
    landed = f"{run.root}/pairs"
    sinks.run_until_caught_up(pairs.writeStream.format("parquet").option("path", landed), run.checkpoint("pairs"))
    smoothed = kv.smoothed_values(spark.readStream.schema(pairs.schema).parquet(landed))
    out = f"{run.root}/smoothed"
    sinks.run_until_caught_up(
        smoothed.writeStream.outputMode("append").foreachBatch(sinks.append_writer(out)),
        run.checkpoint("smoothed"))
    return sinks.all_batches(spark, out, smoothed.schema).drop("batch_id")


def smoothed_values(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Per-key exponential smoothing, one output per message, keyed state checkpointed."""
    return smoothed_values_stream(spark, keyed_source(folder), run or MetricRun(run_folder(spark, "smoothed")))


def final_smoothed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: number of kept messages and the smoothed state after the last one."""
    pairs = kv.kept_pairs(distinct_messages(kv.parse_pairs(read_topic_batch(spark, folder, KEYED_TOPIC))))
    return kv.final_smoothed_state(pairs)


# DuckDB statements over the landed ``keyed_messages``.
KEY_VALUE_PAIRS_SQL = r"""
WITH msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset,
         timezone('UTC', msg_time) AS msg_time, value
  FROM keyed_messages
), parts AS (
  SELECT *, string_split(value, ',') AS p FROM msgs WHERE value IS NOT NULL AND strpos(value, ',') > 0
), pairs AS (
  SELECT topic_partition, msg_offset, msg_time, p[1] AS key,
         TRY_CAST(regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
  FROM parts WHERE regexp_full_match(p[2], '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
)
"""

PARSED_PAIRS_SQL = KEY_VALUE_PAIRS_SQL + "SELECT topic_partition, msg_offset, msg_time, key, value FROM pairs"

RUNNING_MEAN_SQL = KEY_VALUE_PAIRS_SQL + """
SELECT key, count(*)::BIGINT AS n, avg(value)::DOUBLE AS mean FROM pairs GROUP BY key
"""

MEAN_LEADERBOARD_SQL = KEY_VALUE_PAIRS_SQL + """
SELECT row_number() OVER (ORDER BY avg(value) DESC, key)::INTEGER AS rank, key, avg(value)::DOUBLE AS mean
FROM pairs GROUP BY key ORDER BY rank
"""

# The fold of all values up to each message, from 0.
SMOOTHED_VALUES_SQL = KEY_VALUE_PAIRS_SQL + """
SELECT topic_partition, msg_offset, key, value,
       list_reduce(list_prepend(0.0::DOUBLE, list(value) OVER (
           PARTITION BY key ORDER BY msg_time, topic_partition, msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), lambda acc, v: (acc + v) / 2) AS smoothed
FROM pairs
"""

FINAL_SMOOTHED_STATE_SQL = KEY_VALUE_PAIRS_SQL + """
, folded AS (
  SELECT key, msg_time, topic_partition, msg_offset,
         count(*) OVER (PARTITION BY key) AS n,
         list_reduce(list_prepend(0.0::DOUBLE, list(value) OVER (
             PARTITION BY key ORDER BY msg_time, topic_partition, msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), lambda acc, v: (acc + v) / 2) AS smoothed
  FROM pairs
)
SELECT key, n::BIGINT AS n, arg_max(smoothed, (msg_time, topic_partition, msg_offset)) AS smoothed
FROM folded GROUP BY key, n
"""
