"""The cell store against applying all puts at once."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.sources import cell_store
from tidemark.sources.cell_store import CellStore
from tidemark.sources.cells import CELL_SCHEMA, upsert_cells


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batches_of_puts_equal_upserts(spark, request, which, scratch, monkeypatch):
    """Six batches, some of which merge ranges, and one that is applied twice."""
    monkeypatch.setattr(cell_store, "MAX_DELTAS", 2)
    folder = request.getfixturevalue(which)
    cells, puts = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("cells", "cell_puts"))
    store, wanted = CellStore(spark, f"{scratch}/store"), cells
    store.create(cells, ranges=5)
    for batch in range(1, 7):
        some = puts.where(F.pmod(F.xxhash64("row_key", "version"), F.lit(6)) == batch - 1)
        store.put(some, batch)
        store.put(some, batch)
        wanted = upsert_cells(wanted, some)
    assert sorted(map(tuple, store.read().collect()), key=repr) == sorted(map(tuple, wanted.collect()), key=repr)
    assert any(row.batch < 0 for row in store.files().collect())
    first = sorted(map(tuple, upsert_cells(cells, puts.limit(0)).collect()), key=repr)
    assert sorted(map(tuple, store.read(batch=0).collect()), key=repr) == first


def test_only_touched_ranges_are_written(spark, scratch):
    rows = [(f"k{i:03d}", "cf", "sales", None, str(i)) for i in range(100)]
    store = CellStore(spark, f"{scratch}/store")
    store.create(spark.createDataFrame(rows, CELL_SCHEMA), ranges=4)
    store.put(spark.createDataFrame([("k001", "cf", "sales", None, "x"), ("a", "cf", "sales", None, "y")], CELL_SCHEMA), 1)
    assert [name for name in os.listdir(f"{scratch}/store/cells/written=1") if "=" in name] == ["key_range=0"]
    values = {row.row_key: row.value for row in store.read().collect()}
    assert len(values) == 101 and values["k001"] == "x" and values["a"] == "y"


def test_empty_store(spark, scratch):
    store = CellStore(spark, f"{scratch}/store")
    assert store.last_batch() is None
    store.create(spark.createDataFrame([], CELL_SCHEMA))
    assert store.read().collect() == []
    store.put(spark.createDataFrame([("k", "cf", "q", None, "v")], CELL_SCHEMA), 1)
    assert [row.value for row in store.read().collect()] == ["v"]
