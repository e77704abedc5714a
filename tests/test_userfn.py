import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators import userfn
from tidemark.plans import pageviews
from tidemark.plans import userfn as jobs

from .oracle import assert_same_rows


def test_user_functions_equal_builtin_term_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(jobs.user_function_term_counts(spark, folder), folder, pageviews.TITLE_TERM_COUNTS_SQL)


def test_equal_functions_give_equal_rows(spark, sf0001):
    other = jobs.user_function_term_counts(
        spark, sf0001,
        normalize=lambda s: s.map(lambda t: "".join(c if c in "abcdefghijklmnopqrstuvwxyz0123456789" else "_"
                                                    for c in t.lower())),
        split=lambda s: s.map(lambda t: t.split("_")),
        keep=lambda s: s != "",
        merge=lambda s: int(sum(s)))
    base = jobs.user_function_term_counts(spark, sf0001)
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, base.collect()))


def test_reduce_by_key_and_map_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4), ("a", 5)], "k string, v long").repartition(3)
    got = {r.k: r.v for r in userfn.reduce_by_key(df, ["k"], "v", lambda s: int(s.max()), "k string, v long").collect()}
    assert got == {"a": 5, "b": 2, None: 4}
    mapped = userfn.map_rows(df, lambda b: pd.DataFrame({"k": b["k"], "v2": b["v"] * 2}), "k string, v2 long")
    assert sorted(r.v2 for r in mapped.collect()) == [2, 4, 6, 8, 10]
    kept = userfn.filter_with(df, lambda b: b["v"] > 2, ["v"])
    assert kept.count() == 3
    upper = userfn.scalar_udf(lambda s: s.str.upper(), "string")
    assert df.where(F.col("k").isNotNull()).select(upper("k")).distinct().count() == 2


def test_flat_map_rows_emits_many_per_record(spark):
    df = spark.createDataFrame([("a b c",), ("",), ("d",)], "line string")

    def words(batch):
        rows = [(w,) for line in batch["line"] for w in line.split()]
        return pd.DataFrame(rows, columns=["word"])

    got = sorted(r.word for r in userfn.flat_map_rows(df, words, "word string").collect())
    assert got == ["a", "b", "c", "d"]
