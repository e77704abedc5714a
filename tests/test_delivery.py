"""Delivery audit and the runs of offsets behind it."""

import datetime as dt

import pytest

from tidemark.plans import delivery
from tidemark.plans.edits import MetricRun
from tidemark.sources.topics import TopicSource
from tidemark.streaming import offsets

from .oracle import assert_same_rows

SCHEMA = "topic_partition int, msg_offset long, msg_time timestamp, value string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(delivery.topic_delivery_audit(spark, folder), folder, delivery.OFFSET_RUNS_SQL)


def test_late_messages_close_gaps(spark, scratch, monkeypatch):
    """Micro-batches with gaps, copies across them and a stop; stretches of four offsets, so that runs cross their borders."""
    monkeypatch.setattr(offsets, "OFFSETS_PER_STATE", 4)
    run, found = MetricRun(f"{scratch}/run"), []
    for number, numbers in enumerate([[0, 1, 2, 3, 4, 9], [4, 4, 6, 7], [5, 20], [8, 0]]):
        rows = [(1, offset, dt.datetime(2024, 1, 1, number, offset), None) for offset in numbers]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        audit = delivery.audit_topic(spark, TopicSource(path=f"{scratch}/landing"), run, "t")
        found.append([(r.first_offset, r.last_offset, r.messages, r.copies, r.last_time.hour) for r in audit.orderBy("first_offset").collect()])
    assert found == [[(0, 4, 5, 0, 0), (9, 9, 1, 0, 0)], [(0, 4, 5, 2, 1), (6, 7, 2, 0, 1), (9, 9, 1, 0, 0)],
                     [(0, 7, 8, 2, 2), (9, 9, 1, 0, 0), (20, 20, 1, 0, 2)], [(0, 9, 10, 3, 3), (20, 20, 1, 0, 2)]]
