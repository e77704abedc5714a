"""The hourly page-view log: raw lines to typed records.

A line is ``project title requests size`` separated by single spaces.  It is
valid when it has at least four fields and the third and fourth are whole
numbers within 64 bits; later fields are ignored.  Invalid lines are kept
aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strict_long

PAGEVIEW_COLUMNS = ["line_id", "hour", "project", "title", "requests", "size"]

# Declared for reads, so that the log of an empty input has its columns.
PARSED_LOG_SCHEMA = ("line_id long, hour timestamp, project string, title string, requests long, size long, "
                     "raw_line string, reason string, status string")


# Name of the folder that holds an hour's files.
HOUR_FOLDER = "yyyyMMdd-HHmmss"


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """``line`` and ``hour`` of a landed log: text files in one folder per hour, such as ``hour=20260302-050000``."""
    lines = spark.read.schema("line string, hour string").text(path)
    return lines.withColumn("hour", F.to_timestamp("hour", HOUR_FOLDER))


def parse_pageview_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``project, title, requests, size`` and ``reason`` (null for a valid line)."""
    # At most five pieces: the four fields and the untouched rest of the line.
    fields = F.split(F.col(text), " ", 5)
    requests = strict_long(F.get(fields, 2))
    size = strict_long(F.get(fields, 3))
    reason = (F.when(F.col(text).isNull() | (F.col(text) == ""), F.lit("empty line"))
              .when(F.size(fields) < 4, F.lit("fewer than four fields"))
              .when(requests.isNull(), F.lit("requests is not a whole number"))
              .when(size.isNull(), F.lit("size is not a whole number")))
    return lines.select(
        "*",
        F.get(fields, 0).alias("project"),
        F.get(fields, 1).alias("title"),
        requests.alias("requests"),
        size.alias("size"),
        reason.alias("reason"),
    )


def valid_pageviews(lines: DataFrame, text: str = "line", on_error: str = "drop") -> DataFrame:
    """Typed page-view records of the valid lines.

    ``on_error="drop"`` skips invalid lines; ``"fail"`` makes the job fail at
    the first invalid line it meets, naming the line and the reason.
    """
    parsed = parse_pageview_lines(lines, text)
    keep = [c for c in PAGEVIEW_COLUMNS if c in parsed.columns]
    if on_error == "fail":
        where = F.col("line_id").cast("string") if "line_id" in parsed.columns else F.col(text)
        failure = F.raise_error(F.concat(F.lit("invalid page-view line "), where, F.lit(": "), F.col("reason")))
        return parsed.where(F.col("reason").isNull() | failure.isNull()).select(*keep)
    if on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where(F.col("reason").isNull()).select(*keep)


def rejected_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Lines that do not parse, with their id, text and the reason."""
    parsed = parse_pageview_lines(lines, text)
    keep = [c for c in ("line_id", "hour", text, "reason") if c in parsed.columns]
    return parsed.where(F.col("reason").isNotNull()).select(*keep)


def write_parsed_log(lines: DataFrame, path: str, text: str = "line") -> None:
    """Parse the raw lines once and write them partitioned by ``status``.

    ``status=valid`` holds the typed records, ``status=rejected`` the raw
    line with its id and reason (the quarantine).  One pass over the raw
    log feeds both.
    """
    parsed = parse_pageview_lines(lines, text)
    valid = F.col("reason").isNull()
    out = parsed.select(
        *[c for c in PAGEVIEW_COLUMNS if c in parsed.columns],
        F.when(~valid, F.col(text)).alias("raw_line"), "reason",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"))
    out.write.mode("overwrite").partitionBy("status").parquet(path)


def read_parsed_log(spark, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(typed records, quarantine, counts per status)`` of a log written by :func:`write_parsed_log`."""
    table = spark.read.schema(PARSED_LOG_SCHEMA).parquet(path)
    typed = table.where(F.col("status") == "valid").select(*PAGEVIEW_COLUMNS)
    quarantine = table.where(F.col("status") == "rejected").select("line_id", "hour", "raw_line", "reason")
    counts = table.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    return typed, quarantine, counts
