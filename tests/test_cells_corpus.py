import pytest
from pyspark.sql import functions as F

from tidemark.operators import cells as cell_ops
from tidemark.operators import text
from tidemark.plans import cells as jobs
from tidemark.plans import corpus
from tidemark.sources import cells as store

from .oracle import assert_same_rows

CASES = [
    (jobs.sales_cell_pivot, jobs.SALES_REFUND_PIVOT_SQL),
    (jobs.sum_by_key_prefix, jobs.SALES_PER_PREFIX_SQL),
    (jobs.sales_sum_job, jobs.SALES_SUM_CELLS_SQL),
    (jobs.upsert_cells, jobs.UPSERTED_CELLS_SQL),
    (corpus.tokenize_lines, corpus.TOKENS_SQL),
    (corpus.word_count_table, corpus.WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


CELL_SCHEMA = "row_key string, family string, qualifier string, version timestamp, value string"


def _cells(spark, rows):
    import datetime as dt
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(k, f, q, base + dt.timedelta(hours=h), v) for k, f, q, h, v in rows], CELL_SCHEMA)


def test_sum_by_prefix_skips_bad_cells(spark):
    cells = _cells(spark, [("a#1", "cf", "sales", 1, "10"), ("a#2", "cf", "sales", 1, "-3"),
                           ("b", "cf", "sales", 1, "5"), ("c#1", "cf", "sales", 1, "x"),
                           ("d#1", "cf", "sales", 1, " 5"), ("e#1", "cf", "sales", 1, "2147483648"),
                           ("a#3", "cf", "Sales", 1, "100"), ("a#4", "meta", "sales", 1, "100"),
                           ("f#1", "cf", "sales", 1, "1"), ("f#1", "cf", "sales", 2, "n/a"),
                           ("g#1", "cf", "sales", 2, "+7"), ("g#1", "cf", "sales", 1, "oops")])
    got = {r.prefix: (r.total, r.cells) for r in cell_ops.sum_by_key_prefix(cells).collect()}
    assert got == {"a": (7, 2), "b": (5, 1), "g": (7, 1)}


def test_upsert_rules_and_idempotence(spark):
    stored = _cells(spark, [("k1", "cf", "sales", 5, "old"), ("k2", "cf", "sales", 5, "keep"),
                            ("k3", "cf", "sales", 5, "tie")])
    puts = _cells(spark, [("k1", "cf", "sales", 6, "new"), ("k2", "cf", "sales", 4, "older"),
                          ("k3", "cf", "sales", 5, "a"), ("k3", "cf", "sales", 5, "b"),
                          ("k3", "cf", "sales", 5, None), ("k4", "cf", "sales", 1, "fresh"),
                          ("k4", "cf", "sales", 1, "fresh")])
    once = store.upsert_cells(stored, puts)
    got = {r.row_key: r.value for r in once.collect()}
    assert got == {"k1": "new", "k2": "keep", "k3": "b", "k4": "fresh"}
    twice = store.upsert_cells(once, puts)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_pivot_current_values(spark):
    cells = _cells(spark, [("r1", "cf", "sales", 1, "1"), ("r1", "cf", "sales", 2, None),
                           ("r1", "cf", "refund", 1, "9"), ("r2", "cf", "refund", 3, "4"),
                           ("r3", "cf2", "sales", 1, "1")])
    got = {r.row_key: (r.sales, r.refund) for r in store.scan_cells(cells, "cf", ["sales", "refund"]).collect()}
    assert got == {"r1": (None, "9"), "r2": (None, "4")}


def test_sales_sum_job_rerun_is_unchanged(spark, sf0001, scratch):
    first = sorted(map(tuple, jobs.sales_sum_job(spark, sf0001, output=f"{scratch}/out").collect()))
    second = sorted(map(tuple, jobs.sales_sum_job(spark, sf0001, output=f"{scratch}/out").collect()))
    assert first == second and first


def test_word_count_rules(spark):
    lines = spark.createDataFrame([("a A  a,\ta",), ("",), ("   ",), ("x y z\r",), ("\fq\fq",)], "value string")
    got = {r.word: r.n for r in text.word_count(lines, "value").collect()}
    assert got == {"a": 2, "A": 1, "a,": 1, "x y": 1, "z": 1, "q": 2}
    toks = text.tokenize(lines.withColumn("id", F.monotonically_increasing_id()), "value", ["id"])
    assert toks.count() == sum(got.values())


def test_word_count_folder_roundtrip(spark, scratch):
    import os
    os.makedirs(f"{scratch}/in/sub")
    with open(f"{scratch}/in/one.txt", "w") as fh:
        fh.write("b a\tb\nc\n")
    with open(f"{scratch}/in/sub/two.txt", "w") as fh:
        fh.write("a\r\n\n")
    got = {r.word: r.n for r in corpus.word_count_folder(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    written = sorted(open(os.path.join(f"{scratch}/out", f)).read() for f in os.listdir(f"{scratch}/out")
                     if f.startswith("part-"))
    assert "a\t2\n" in "".join(written)
