"""Levelled tables against counting everything at once."""

import os
import random
from collections import Counter

import pytest

from tidemark.streaming import levels
from tidemark.streaming.edits import merge_counts


@pytest.mark.parametrize("last,expected", [(0, [(0, 0)]), (2, [(1, 2)]), (4, [(1, 2), (0, 3), (0, 4)]), (8, [(2, 8)]), (12, [(2, 8), (1, 11), (0, 12)])])
def test_few_runs_hold_everything(monkeypatch, last, expected):
    monkeypatch.setattr(levels, "FAN_OUT", 3)
    assert levels.runs_up_to(last) == expected


def test_counts_equal_one_count_of_all(spark, scratch, monkeypatch):
    """Thirteen micro-batches, of which one is empty and two are replayed; a new batch writes no more than its own rows and full levels."""
    monkeypatch.setattr(levels, "FAN_OUT", 3)
    store = levels.LevelledTable(f"{scratch}/counts", merge_counts)
    assert store.read(spark) is None
    chosen, wanted = random.Random(1), Counter()
    for batch_id in range(13):
        batch = Counter(chosen.choice(["a", "b", "c", None]) for _ in range(0 if batch_id == 5 else 4))
        for _ in range(2 if batch_id in (2, 7) else 1):
            store.add(spark.createDataFrame(list(batch.items()), "user string, n long"), batch_id)
        wanted += batch
        assert {row.user: row.n for row in store.read(spark).collect()} == wanted
    assert sorted(os.listdir(f"{scratch}/counts")) == ["level=0", "level=1", "level=2"]


def test_shares_and_missing_classes_merge(spark):
    rows = [(1, 2, None, None), (1, 1, None, None), (2, 1, 2, 1 / 3), (2, 1, None, None)]
    merged = merge_counts(spark.createDataFrame(rows, "window_start long, bots long, non_bots long, share double"))
    assert sorted(map(tuple, merged.collect())) == [(1, 3, None, None), (2, 2, 2, 0.5)]
