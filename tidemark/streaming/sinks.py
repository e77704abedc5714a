"""Streaming sinks written from the executors, each idempotent per micro-batch.

Every sink writes micro-batch ``N`` into its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces its own output and
never doubles it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType


def batch_folder(path: str, batch_id: int) -> str:
    """The folder a sink writes micro-batch ``batch_id`` to."""
    return f"{path}/batch_id={batch_id}"


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each trigger's full result as one snapshot."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def append_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each trigger's rows (new or changed) under its batch id."""
    return snapshot_writer(path)


def topic_writer(path: str | None = None, bootstrap_servers: str | None = None,
                 topic: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function publishing each row as one JSON message.

    Messages go to a Kafka topic when ``bootstrap_servers`` is given, else to
    text files (one message per line) under ``path``.  The files are written
    once per batch id; Kafka delivery is at least once, so a replayed batch
    may send its rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"}).alias("value"))
        if bootstrap_servers:
            (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic).save())
        else:
            messages.write.mode("overwrite").text(batch_folder(path, batch_id))

    return write


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a query over everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


_NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def nothing_written(exc: AnalysisException) -> bool:
    return exc.getCondition() in _NOTHING_WRITTEN


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The snapshot of the highest batch id under ``path`` (empty if there is none yet)."""
    try:
        snaps = spark.read.parquet(path)
    except AnalysisException as exc:
        if nothing_written(exc):
            return spark.createDataFrame([], schema)
        raise
    last = snaps.agg(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == last).select(*schema.fieldNames())


def all_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row written under ``path`` with its ``batch_id``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if nothing_written(exc):
            with_batch = StructType([*schema.fields, StructField("batch_id", IntegerType())])
            return spark.createDataFrame([], with_batch)
        raise


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by :func:`topic_writer` to files: ``value`` and the batch id."""
    try:
        return spark.read.text(path)
    except AnalysisException as exc:
        if nothing_written(exc):
            return spark.createDataFrame([], "value string, batch_id int")
        raise
