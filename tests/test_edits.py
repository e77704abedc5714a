import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import edits as jobs
from tidemark.streaming import edits as metrics

from .oracle import assert_same_rows

BATCH_CASES = [
    (jobs.edit_log, jobs.EDIT_LOG_SQL),
    (jobs.edits_per_period, jobs.EDITS_PER_PERIOD_SQL),
    (jobs.articles_changed_per_period, jobs.ARTICLES_CHANGED_PER_PERIOD_SQL),
    (jobs.bot_share_per_hour, jobs.BOT_SHARE_PER_HOUR_SQL),
    (jobs.edits_per_wiki, jobs.EDITS_PER_WIKI_SQL),
    (jobs.top_editors, jobs.TOP_EDITORS_SQL),
    (jobs.edits_per_type, jobs.EDITS_PER_TYPE_SQL),
]

STREAM_CASES = [
    (jobs.edits_per_user, jobs.EDITS_PER_USER_SQL),
    (jobs.edits_per_window, jobs.EDITS_PER_WINDOW_SQL),
    (jobs.bot_counts, jobs.BOT_COUNTS_SQL),
    (jobs.bot_share, jobs.BOT_SHARE_SQL),
    (jobs.edits_per_id, jobs.EDITS_PER_ID_SQL),
    (jobs.edits_hourly_rollup, jobs.EDITS_HOURLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=[c[0].__name__ for c in BATCH_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_decoded_table_matches_duckdb(spark, odd):
    assert_same_rows(metrics.edit_table(jobs.decoded_edits(spark, odd)), odd, jobs.EDIT_TABLE_SQL)


def _edits(spark, seconds_and_bots):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(seconds=s), b, "u", 1, "t") for s, b in seconds_and_bots]
    return spark.createDataFrame(rows, "event_time timestamp, bot boolean, user string, id long, title string")


def test_bot_counts_and_share_keep_nulls(spark):
    edits = _edits(spark, [(0, True), (30, False), (59, False), (60, True), (61, None)])
    got = {r.window_start.minute: (r.bots, r.non_bots, r.share)
           for r in metrics.bot_share(edits).collect()}
    assert got[0][:2] == (1, 2) and abs(got[0][2] - 1 / 3) < 1e-12
    assert got[1] == (1, None, None)
    filled = {r.window_start.minute: (r.bots, r.non_bots) for r in metrics.bot_counts(edits, zero_fill=True).collect()}
    assert filled[1] == (1, 0)


def test_period_starts(spark):
    ts = dt.datetime(2026, 3, 4, 15, 47, 12)  # a Wednesday
    row = spark.range(1).select(*[metrics.period_start(F.lit(ts), g).alias(g) for g in metrics.GRAINS]).first()
    assert row.week == dt.datetime(2026, 3, 2) and row.month == dt.datetime(2026, 3, 1)
    assert row.year == dt.datetime(2026, 1, 1) and row.minute == dt.datetime(2026, 3, 4, 15, 47)
