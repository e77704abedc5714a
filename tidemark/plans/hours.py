"""Final edit figures per hour, each published once, when the hour closes.

Two aggregates run in one stream: edits are counted per minute, and the minutes
that the watermark closes are summed into hours.  Messages that come too late for
their minute go to a table of their own, so a published hour never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.edits import DECODED_EDITS_SQL, MetricRun, edit_source, edit_table_stream, land_decoded_edits, read_edit_table
from tidemark.session import run_folder
from tidemark.sources.topics import TopicSource
from tidemark.streaming import sinks
from tidemark.streaming.edits import EDIT_TABLE_SCHEMA, period_start, timed

DELAY_SECONDS = 60


def is_late(delay_seconds: int) -> Column:
    """Whether a message reached the topic ``delay_seconds`` or more after the end of its event minute."""
    minute = F.unix_micros(period_start(F.col("event_time"), "minute"))
    return F.unix_micros("msg_time") >= minute + (60 + delay_seconds) * 1_000_000


def closed_hours(edits: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Hours with their edits, minutes and busiest minute, from a stream of on-time edits, each when it closes.

    A topic is read in the order of msg_time, so an edit that is on time comes
    before any whose event time is later by a minute and the delay.  Rows without
    an offset only move time on.
    """
    counted = edits.withWatermark("event_time", f"{60 + delay_seconds} seconds")
    minutes = counted.groupBy(F.window("event_time", "1 minute").alias("minute")).agg(F.count("msg_offset").alias("n"))
    # Of minutes with equal counts the earliest wins.
    busiest = F.max(F.struct("n", (-F.unix_micros("minute.start")).alias("before")))
    hours = minutes.groupBy(F.window(F.window_time("minute"), "1 hour").alias("hour")).agg(
        F.sum("n").alias("edits"), F.count_if(F.col("n") > 0).alias("minutes"), busiest.alias("peak"))
    return hours.where(F.col("edits") > 0).select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "edits", "minutes",
        F.timestamp_micros(-F.col("peak.before")).alias("peak_minute"), F.col("peak.n").alias("peak_edits"))


def publish_closed_hours(spark: SparkSession, source: TopicSource, run: MetricRun, close_all: bool, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Publish the hours of the topic that have closed, and return all that have so far.

    ``close_all`` says that the topic has ended: a row far enough ahead of all
    edits then closes their hours too.  Without it, hours still open wait for the next run.
    """
    land_decoded_edits(spark, source, run.edits, run.checkpoint("edits"))
    clock, hours, late = f"{run.root}/clock", f"{run.root}/hours", f"{run.root}/late"
    last = read_edit_table(spark, run.edits).where(~is_late(delay_seconds)).select(F.max("event_time").alias("event_time"))
    ahead = last.select((F.col("event_time") + F.expr(f"INTERVAL '{2 * 3600 + 60 + delay_seconds}' SECOND")).alias("event_time"))
    tick = ahead.where(F.lit(close_all)).select(*[
        (F.col(field.name) if field.name == "event_time" else F.lit(None)).cast(field.dataType).alias(field.name) for field in EDIT_TABLE_SCHEMA])
    tick.write.mode("append").parquet(clock)
    edits = timed(edit_table_stream(spark, run.edits))
    on_time = edits.where(~is_late(delay_seconds)).unionByName(edit_table_stream(spark, clock))
    for rows, path, name in ((closed_hours(on_time, delay_seconds), hours, "hours"), (edits.where(is_late(delay_seconds)), late, "late")):
        sinks.run_until_caught_up(rows.writeStream.format("parquet").option("path", path).outputMode("append"), run.checkpoint(name))
    return spark.read.schema(closed_hours(on_time).schema).parquet(hours)


def closed_hour_edits(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """The final figures of every hour of the landed edit topic."""
    return publish_closed_hours(spark, edit_source(folder), run or MetricRun(run_folder(spark, "closed-hours")), close_all=True)


# DuckDB statement over ``edit_stream``.
CLOSED_HOURS_SQL = DECODED_EDITS_SQL + """
, minutes AS (
  SELECT us // 60000000 AS minute, count(*) AS n FROM timed
  WHERE epoch_us(msg_time) < (us // 60000000 + 2) * 60000000 GROUP BY ALL
)
SELECT make_timestamp((minute // 60) * 3600000000) AS hour_start, make_timestamp((minute // 60 + 1) * 3600000000) AS hour_end,
       sum(n)::BIGINT AS edits, count(*)::BIGINT AS minutes,
       make_timestamp(arg_max(minute, (n, -minute)) * 60000000) AS peak_minute, max(n)::BIGINT AS peak_edits
FROM minutes GROUP BY minute // 60
"""
