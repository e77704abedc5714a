"""Topic sources: messages ``(topic_partition, msg_offset, msg_time, value)`` from Kafka or landed files.

A topic is read either from a Kafka cluster or, offline, from Parquet files
of landed messages with the same four columns; both give the same streaming
DataFrame, so every job downstream is the same.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.streaming.offsets import first_deliveries
from tidemark.tables import read_table, read_table_stream

MESSAGE_COLUMNS = ["topic_partition", "msg_offset", "msg_time", "value"]

# Declared schema of a landed topic message.
MESSAGE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType()),
    StructField("msg_time", TimestampType()), StructField("value", StringType()),
])
MESSAGE_KEY = ["topic_partition", "msg_offset"]


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    ``path`` is a landing folder of Parquet message files; ``folder``/``table``
    name one table file in a folder of tables; ``bootstrap_servers`` and
    ``topic`` name a Kafka subscription instead.  ``max_files_per_trigger``
    bounds a micro-batch of landed files, ``options`` pass through to Kafka.
    """

    path: str | None = None
    folder: str | None = None
    table: str | None = None
    bootstrap_servers: str | None = None
    topic: str | None = None
    max_files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A streaming DataFrame of the topic's messages with text payloads."""
    if source.bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest"))
        for key, value in source.options.items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("msg_time"), F.col("value").cast("string").alias("value"))
    if source.path:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        return reader.parquet(source.path).select(*MESSAGE_COLUMNS)
    return read_table_stream(spark, source.folder, source.table, source.max_files_per_trigger,
                             MESSAGE_SCHEMA).select(*MESSAGE_COLUMNS)


def read_topic_batch(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All landed messages of a topic as a batch DataFrame."""
    return read_table(spark, folder, table).select(*MESSAGE_COLUMNS)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``: redelivered copies are dropped, however late they come.

    A redelivered copy repeats its original whole, so any one of them may
    stay, and rows may be decoded and narrowed first: only the columns in use
    are shuffled.  On a stream the offsets seen are kept as runs
    (:func:`tidemark.streaming.offsets.first_deliveries`), which takes neither a
    watermark nor a state row for each message.
    """
    return first_deliveries(messages) if messages.isStreaming else messages.dropDuplicates(MESSAGE_KEY)
