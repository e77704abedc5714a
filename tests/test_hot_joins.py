"""Joins in which one key holds a third of all rows."""

import statistics

import pytest
from pyspark.sql import functions as F

from tidemark.operators.relational import heavy_keys, join_hot

# Names in capitals, since join keys may be any text.
ROWS = 30_000


@pytest.fixture(scope="module")
def sides(spark):
    key = F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 50 == 1, F.lit(None)).otherwise(F.concat(F.lit("k"), F.col("id") % 5000))
    left = spark.range(ROWS).select("id", key.alias("key"), F.lit(1).alias("one"))
    right = left.select("key").where("key <> 'k7'").distinct().select("key", F.length("key").alias("size")).unionByName(
        spark.createDataFrame([("HOT", 99), ("nowhere", 1)], "key string, size int"))
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_equals_a_plain_join(sides, how):
    left, right = sides
    order = sorted(left.join(right, ["key"], how).columns)
    plain = left.join(right, ["key"], how).select(*order)
    hot = join_hot(left, right, ["key"], how).select(*order)
    assert hot.count() == plain.count() and hot.exceptAll(plain).isEmpty()


def test_no_task_reads_much_more_than_the_others(spark, sides):
    left, right = sides
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = [row["count"] for row in join_hot(left, right, ["key"], "left_semi").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(rows) <= 2 * statistics.median(rows)


def test_only_heavy_keys_are_split(spark, sides):
    left, _ = sides
    assert list(heavy_keys(left, ["key"], 8)) == [spark.range(1).select(F.xxhash64(F.lit("HOT"))).first()[0]]
    assert heavy_keys(left.limit(0), ["key"], 8) == {}
    assert join_hot(left.limit(0), left, ["key"]).count() == 0
