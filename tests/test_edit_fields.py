"""Decoding of single messages: what counts as a JSON object and as an instant.  All payloads are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.edits import decode_edit
from tidemark.functions.text import strict_long
from tidemark.sources import cells


def decoded(spark, *payloads):
    rows = spark.createDataFrame(list(enumerate(payloads)), "n int, value string")
    return [r.e for r in rows.select("n", decode_edit(F.col("value")).alias("e")).orderBy("n").collect()]


def test_only_whole_objects_are_well_formed(spark):
    good = ['{"id":1}', ' {"id":1}\n', "{}"]
    bad = ['{"id":1} garbage', "{'id':1}", '{"id":1},{"id":2}', '{"id":1}]', '{"id":1},0,null', "[1]", "7", "", None, '{"id":1']
    assert [e.malformed for e in decoded(spark, *good, *bad)] == [False] * 3 + [True] * len(bad)


@pytest.mark.parametrize("text,want", [
    ("2024-01-02T03:04Z", dt.datetime(2024, 1, 2, 3, 4)), ("2024-01-02 03:04:05.5+01:00", dt.datetime(2024, 1, 2, 2, 4, 5, 500000)),
    ("2024-01-02", dt.datetime(2024, 1, 2)), ("2024-01-02T03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("10:00:00", None), ("T10:00", None), ("2024", None), ("2024-13-02", None), ("soon", None)])
def test_event_times(spark, text, want):
    assert decoded(spark, f'{{"timestamp":"{text}"}}')[0].event_time == want


def test_numbers_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("100",), ("100\r",), ("100\n",), ("+7",)], "t string")
    assert [r[0] for r in rows.select(strict_long(F.col("t"))).collect()] == [100, None, None, 7]
