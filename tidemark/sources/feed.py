"""Server-sent-event captures of the recent-change feed: bodies in, edit payloads out.

A capture body is a run of events, each ended by a blank line.  Lines that
start with ``:`` are comments; ``event:`` names the event type; one or more
``data:`` lines carry the payload, joined by line feeds.  A last block not
ended by a blank line was cut off and is not an event.  All of it is
column expressions over the body, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field(lines: Column, name: str) -> Column:
    return F.filter(lines, lambda line: line.startswith(f"{name}:"))


def _value(line: Column, name: str) -> Column:
    return F.regexp_replace(line, f"^{name}: ?", "")


def feed_events(body: Column) -> Column:
    """Array of the counted events in order, each with its ``payload`` and the text of its ``id`` line, or null.

    An event counts when its block was ended by a blank line, its type is
    ``message`` or absent, and it has at least one ``data:`` line.
    """
    blocks = F.split(body, "\n\n", -1)
    ended = F.slice(blocks, 1, F.greatest(F.size(blocks) - 1, F.lit(0)))

    def last_value(lines: Column, name: str) -> Column:
        return _value(F.try_element_at(_field(lines, name), F.lit(-1)), name)

    events = F.transform(F.transform(ended, lambda block: F.split(block, "\n", -1)), lambda lines: F.struct(
        last_value(lines, "event").alias("type"), last_value(lines, "id").alias("id"),
        F.transform(_field(lines, "data"), lambda line: _value(line, "data")).alias("data")))
    counted = F.filter(events, lambda e: (e["type"].isNull() | (e["type"] == "message")) & (F.size(e["data"]) > 0))
    return F.transform(counted, lambda e: F.struct(F.array_join(e["data"], "\n").alias("payload"), e["id"].alias("id")))


def extract_feed_events(captures: DataFrame, body: str = "body", keys: list[str] | None = None) -> DataFrame:
    """One row per counted event: the capture keys, ``event_no`` from 1, and the ``payload``."""
    keys = keys or ["capture_id"]
    return identified_feed_events(captures, body, keys).drop("event_id")


def identified_feed_events(captures: DataFrame, body: str, keys: list[str]) -> DataFrame:
    """The events of :func:`extract_feed_events` with ``event_id``, the text of their id line."""
    return (captures.select(*keys, F.posexplode(feed_events(F.col(body))).alias("_pos", "_event"))
            .select(*keys, (F.col("_pos") + 1).cast("int").alias("event_no"), "_event.payload", F.col("_event.id").alias("event_id")))


def once_per_event(events: DataFrame) -> DataFrame:
    """Drop events that an earlier or overlapping capture held already: same id line and same payload.

    Events without an id line are never copies.  On a stream the state keeps 128
    bits an event, for as long as the query lives, since an old capture may land again.
    """
    names = F.when(F.col("event_id").isNotNull(), F.to_json(F.struct("event_id", "payload"))).otherwise(
        F.to_json(F.struct("capture_id", "event_no")))
    return events.withColumn("_name", F.unhex(F.md5(names))).dropDuplicates(["_name"]).drop("_name")


def read_capture_files(spark, path: str, streaming: bool = True) -> DataFrame:
    """Landed capture files, one row per file: ``capture`` (the file path) and ``body`` (its whole text).

    As a stream, every new file that lands becomes part of the next micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("capture"), F.col("value").alias("body"))
