"""Delivery audit: which messages of a topic arrived, which are missing, and how many came more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.edits import EDIT_TOPIC, MetricRun
from tidemark.plans.keyed import KEYED_TOPIC
from tidemark.session import run_folder
from tidemark.sources.topics import TopicSource, read_topic
from tidemark.streaming import sinks
from tidemark.streaming.levels import LevelledTable
from tidemark.streaming.offsets import merge_runs, offset_runs


def audit_topic(spark: SparkSession, source: TopicSource, run: MetricRun, topic: str) -> DataFrame:
    """Unbroken runs of the offsets delivered so far, with the copies among them.

    Each micro-batch stores the runs of its own messages; the result merges
    them.  A message that fills a gap joins the runs on both sides.
    """
    runs = LevelledTable(f"{run.root}/runs/{topic}", merge_runs)
    messages = read_topic(spark, source).select("topic_partition", "msg_offset", "msg_time")
    sinks.run_until_caught_up(
        messages.writeStream.foreachBatch(lambda batch, batch_id: runs.add(offset_runs(batch), batch_id)), run.checkpoint(topic))
    found = runs.read(spark)
    found = offset_runs(spark.createDataFrame([], messages.schema)) if found is None else found
    length = F.col("last_offset") - F.col("first_offset") + 1
    return found.select(F.lit(topic).alias("topic"), "topic_partition", "first_offset", "last_offset", length.alias("messages"),
                        (F.col("rows") - length).alias("copies"), "first_time", "last_time")


def topic_delivery_audit(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """The delivery audit of the edit topic and the keyed topic."""
    run = run or MetricRun(run_folder(spark, "delivery-audit"))
    topics = [EDIT_TOPIC, KEYED_TOPIC]
    return reduce(DataFrame.unionByName, [audit_topic(spark, TopicSource(folder=folder, table=topic), run, topic) for topic in topics])


# DuckDB statement: successive offsets keep their distance to their row number.
OFFSET_RUNS_SQL = """
WITH delivered AS (
  SELECT 'edit_stream' AS topic, topic_partition, msg_offset, timezone('UTC', msg_time) AS t FROM edit_stream
  UNION ALL SELECT 'keyed_messages', topic_partition, msg_offset, timezone('UTC', msg_time) FROM keyed_messages
), messages AS (
  SELECT topic, topic_partition, msg_offset, count(*) AS n, min(t) AS first_time, max(t) AS last_time FROM delivered GROUP BY ALL
), numbered AS (
  SELECT *, msg_offset - row_number() OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset) AS run FROM messages
)
SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*)::BIGINT AS messages,
       (sum(n) - count(*))::BIGINT AS copies, min(first_time) AS first_time, max(last_time) AS last_time
FROM numbered GROUP BY topic, topic_partition, run
"""
