"""Hours that close within a stream."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import hours
from tidemark.plans.edits import MetricRun, read_edit_table
from tidemark.sources.topics import TopicSource

from .oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_closed_hours_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(hours.closed_hour_edits(spark, folder), folder, hours.CLOSED_HOURS_SQL)


def test_hours_are_published_once_as_they_close(spark, sf001, scratch):
    """Three slices of the topic with a stop after each: open hours wait, and late messages are set aside."""
    messages = spark.read.parquet(f"{sf001}/edit_stream.parquet")
    lo, hi = [row.timestamp() for row in messages.agg(F.min("msg_time"), F.max("msg_time")).first()]
    run, published = MetricRun(f"{scratch}/run"), []
    for number in range(3):
        place = (F.col("msg_time").cast("double") - lo) / (hi - lo + 1)
        messages.where(F.floor(place * 3) == number).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        found = hours.publish_closed_hours(spark, TopicSource(path=f"{scratch}/landing"), run, close_all=number == 2)
        published.append({tuple(row) for row in found.collect()})
    assert published[0] < published[1] < published[2]
    assert_same_rows(found, sf001, hours.CLOSED_HOURS_SQL)
    late, table = spark.read.parquet(f"{run.root}/late").count(), read_edit_table(spark, run.edits)
    assert 0 < late == table.where("event_time IS NOT NULL").count() - sum(row[2] for row in published[2])
