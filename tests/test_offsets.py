"""Message de-duplication by runs of offsets."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.sources.topics import TopicSource, distinct_messages, read_topic
from tidemark.streaming import offsets, sinks

SCHEMA = "topic_partition int, msg_offset long, msg_time timestamp, value string"
TIME = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


def test_runs_equal_a_set_of_offsets():
    chosen = random.Random(1)
    seen, runs = set(), np.zeros((0, 2), np.int64)
    for _ in range(200):
        batch = np.array([chosen.randrange(400) for _ in range(chosen.randrange(1, 9))])
        is_new = offsets.unseen(runs, batch)
        assert [(int(o) not in seen and o not in batch[:i]) for i, o in enumerate(batch)] == is_new.tolist()
        seen |= set(batch.tolist())
        runs = offsets.with_offsets(runs, batch[is_new])
        assert [o for first, last in runs for o in range(first, last + 1)] == sorted(seen)
        assert (runs[1:, 0] > runs[:-1, 1] + 1).all()
    assert len(offsets.with_offsets(runs, np.array(sorted(set(range(400)) - seen), np.int64))) == 1


def test_late_copies_go_and_late_messages_stay(spark, scratch, monkeypatch):
    """Copies come again in later micro-batches and after a restart; message 2 comes last of all."""
    monkeypatch.setattr(offsets, "OFFSETS_PER_STATE", 4)
    landing = f"{scratch}/landing"
    batches = [[0, 1, 1, 3], [3, 4, 5, 0], [9, 1 << 60], [5, 2, 2, 9, 1 << 60]]

    def land(number, numbers):
        rows = [(partition, o, TIME, None if o == 4 else f"v{o}") for o in numbers for partition in (0, 1)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/batch-{number}")

    def run():
        # ``number`` stands for a nullable whole number that a double could not hold.
        rows = read_topic(spark, TopicSource(path=landing, max_files_per_trigger=1)).withColumn("number", F.when(F.col("msg_offset") > 3, F.col("msg_offset") + (1 << 60) + 1))
        writer = distinct_messages(rows).writeStream.format("parquet").option("path", f"{scratch}/out")
        sinks.run_until_caught_up(writer, f"{scratch}/checkpoint")

    for number, numbers in enumerate(batches):
        land(number, numbers)
        if number in (1, 3):
            run()
    got = sorted(tuple(row) for row in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted((p, o, TIME, None if o == 4 else f"v{o}", o + (1 << 60) + 1 if o > 3 else None) for p in (0, 1) for o in {0, 1, 2, 3, 4, 5, 9, 1 << 60})
