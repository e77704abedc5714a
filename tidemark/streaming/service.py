"""The edit-analytics service: one topic feeding windowed metrics to snapshot and topic sinks.

A decoder query lands the topic once as a Parquet edit table (each message
once).  From it, five metrics are kept as levelled counts (late events
included) and three publish their changed rows as JSON messages
(update mode, late events dropped once their window closes).  Each query has
its own checkpoint, so each restarts independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.topics import TopicSource, read_topic
from tidemark.streaming import edits as metrics
from tidemark.streaming import sinks
from tidemark.streaming.levels import LevelledTable

COUNT_METRICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "edits_per_user": metrics.edits_per_user,
    "edits_per_window": metrics.edits_per_window,
    "bot_counts": metrics.bot_counts,
    "bot_share": metrics.bot_share,
    "edits_per_id": metrics.edits_per_id,
}

TOPIC_METRICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "edits_per_window": metrics.edits_per_window,
    "edits_per_user": metrics.edits_per_user,
    "bot_counts": metrics.bot_counts,
}


class EditAnalyticsService:
    """Starts, runs and inspects the eight metric queries of one edit topic."""

    def __init__(self, spark: SparkSession, source: TopicSource, root: str,
                 trigger_interval: str = "10 seconds", bootstrap_servers: str | None = None):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.trigger_interval = trigger_interval
        self.bootstrap_servers = bootstrap_servers
        self.queries: list[StreamingQuery] = []

    def counts(self, name: str) -> LevelledTable:
        """What the service has counted so far; ``read`` gives the current result of the metric."""
        return LevelledTable(f"{self.root}/counts/{name}", metrics.merge_counts)

    def topic_path(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    @property
    def edit_table(self) -> str:
        return f"{self.root}/edits"

    def _edits(self) -> DataFrame:
        return self.spark.readStream.schema(metrics.EDIT_TABLE_SCHEMA).parquet(self.edit_table)

    def _decoder(self, catch_up_only: bool) -> StreamingQuery:
        decoded = metrics.decoded_edit_table(read_topic(self.spark, self.source))
        writer = (decoded.writeStream.format("parquet").option("path", self.edit_table).outputMode("append")
                  .option("checkpointLocation", f"{self.root}/checkpoints/edits"))
        writer = writer.trigger(availableNow=True) if catch_up_only else \
            writer.trigger(processingTime=self.trigger_interval)
        return writer.start()

    def start(self, catch_up_only: bool = False) -> list[StreamingQuery]:
        """Start the decoder and all eight metric queries.

        The decoder lands the topic once as a Parquet edit table; every
        metric streams from that table.  With ``catch_up_only`` the decoder
        first consumes everything available, then the metrics do.  The metrics
        start once the decoder has landed the topic's current messages, so
        the topic should hold at least one message when the service starts.
        """
        decoder = self._decoder(catch_up_only)
        if catch_up_only:
            decoder.awaitTermination()
        else:
            # The metrics read the edit table, so let the decoder create it first.
            decoder.processAllAvailable()
        queries = [decoder]
        writers = []
        for name, metric in COUNT_METRICS.items():
            def count(batch: DataFrame, batch_id: int, metric=metric, counts=self.counts(name)) -> None:
                counts.add(metric(batch), batch_id)

            writers.append((f"counts-{name}", self._edits().writeStream.foreachBatch(count)))
        for name, metric in TOPIC_METRICS.items():
            send = sinks.topic_writer(self.topic_path(name), self.bootstrap_servers, f"edits.{name}")
            writers.append((f"topic-{name}", metric(metrics.metric_input(self._edits())).writeStream.outputMode("update").foreachBatch(send)))
        for label, writer in writers:
            writer = (writer.queryName(f"{label}-{abs(hash(self.root)) % 10**8}")
                      .option("checkpointLocation", f"{self.root}/checkpoints/{label}"))
            writer = writer.trigger(availableNow=True) if catch_up_only else \
                writer.trigger(processingTime=self.trigger_interval)
            queries.append(writer.start())
        self.queries = queries
        return queries

    def stop(self) -> None:
        """Stop every query this service started; each resumes from its checkpoint on the next start."""
        for query in self.queries:
            query.stop()

    def run_until_stopped(self) -> None:
        """Run the service until any query stops or fails, then stop the others."""
        self.start()
        try:
            self.spark.streams.awaitAnyTermination()
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Process everything available now on all sinks, then return."""
        for query in self.start(catch_up_only=True):
            query.awaitTermination()

    def summary(self) -> DataFrame:
        """One row per sink: its name, kind and number of rows (snapshot rows or messages sent)."""
        parts = []
        for name in COUNT_METRICS:
            counted = self.counts(name).read(self.spark)
            rows = 0 if counted is None else counted.count()
            parts.append(self.spark.createDataFrame([(name, "snapshot", rows)], "metric string, sink string, rows long"))
        for name in TOPIC_METRICS:
            if self.bootstrap_servers:
                continue
            sent = sinks.read_messages(self.spark, self.topic_path(name))
            parts.append(sent.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("metric"), F.lit("topic").alias("sink"), "rows"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
