import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import keyed as jobs
from tidemark.plans.edits import MetricRun
from tidemark.sources.topics import TopicSource
from tidemark.streaming import keyed as kv

from .oracle import assert_same_rows

CASES = [
    (jobs.parse_key_values, jobs.PARSED_PAIRS_SQL),
    (jobs.running_mean, jobs.RUNNING_MEAN_SQL),
    (jobs.smoothed_values, jobs.SMOOTHED_VALUES_SQL),
    (jobs.smoothed_values_backfill, jobs.SMOOTHED_VALUES_SQL),
    (jobs.final_smoothed_state, jobs.FINAL_SMOOTHED_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_leaderboard_order(spark, request, which):
    folder = request.getfixturevalue(which)
    board = jobs.mean_leaderboard(spark, folder)
    assert_same_rows(board, folder, jobs.MEAN_LEADERBOARD_SQL, ordered=True)


def test_payload_rules(spark):
    # Made-up payloads for the test, broken on purpose.
    payloads = ["q,15", "Q,13", "j, 21", "p,7,7", "q,25.5", "", None, "n;5", "c,", "p,x11", ",19", "a,+3", "a,-2.5 ",
                "a,5.", "a,.5", "a,1e3"]
    df = spark.createDataFrame([(p,) for p in payloads], "value string")
    got = [tuple(r) if r else None for r in (x.p for x in df.select(kv.key_value(F.col("value")).alias("p")).collect())]
    assert got == [("q", 15.0), ("Q", 13.0), ("j", 21.0), ("p", 7.0), ("q", 25.5), None, None, None, None, None,
                   ("", 19.0), ("a", 3.0), ("a", -2.5), None, None, None]


def sequential(values):
    s, out = 0.0, []
    for v in values:
        s = (s + v) / 2
        out.append(s)
    return out


def _land(spark, landing, batch_no, rows):
    spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp, value string") \
        .coalesce(1).write.parquet(f"{landing}/batch-{batch_no:04d}")


def test_smoothing_resumes_after_restart(spark, scratch):
    base = dt.datetime(2026, 3, 3, 9)
    values = [10, 20, 30, 15, 1, 25, 15, 11]
    rows = [(0, i, base + dt.timedelta(seconds=i), f"q,{v}") for i, v in enumerate(values)]
    rows += [(1, i, base + dt.timedelta(seconds=i, milliseconds=500), f"z,{v * 2}") for i, v in enumerate(values)]
    landing, run = f"{scratch}/landing", MetricRun(f"{scratch}/run")
    source = TopicSource(path=landing, max_files_per_trigger=1)
    _land(spark, landing, 0, rows[:3] + rows[8:11])
    first = jobs.smoothed_values_stream(spark, source, run)
    assert sorted(r.smoothed for r in first.where("key = 'q'").collect()) == sorted([5.0, 12.5, 21.25])
    _land(spark, landing, 1, rows[3:8] + rows[8:9] + rows[11:])  # one copy redelivered
    _land(spark, landing, 2, rows[8:9])
    final = jobs.smoothed_values_stream(spark, source, run)
    got = {(r.key, r.msg_offset): r.smoothed for r in final.collect()}
    assert len(got) == final.count() == 16
    assert [got[("q", i)] for i in range(8)] == sequential(values)
    assert [got[("z", i)] for i in range(8)] == sequential([v * 2 for v in values])


def test_final_state_equals_sequential_fold(spark):
    base = dt.datetime(2026, 3, 3, 9)
    vals = [(i * 7919) % 26 for i in range(500)]
    rows = [(i % 2, i, base + dt.timedelta(seconds=i // 3), "k", float(v)) for i, v in enumerate(vals)]
    pairs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp, key string, value double")
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    want = sequential([r[4] for r in ordered])[-1]
    row = kv.final_smoothed_state(pairs).first()
    assert row.n == 500 and abs(row.smoothed - want) <= 1e-12 * abs(want)


def test_old_values_never_drop_out(spark, scratch):
    base = dt.datetime(2026, 3, 3, 9)
    rows = [(0, i, base + dt.timedelta(seconds=i), f"k,{'1' + '0' * 30 if not i else 0}") for i in range(70)]
    _land(spark, f"{scratch}/landing", 0, rows[:40])
    source, run = TopicSource(path=f"{scratch}/landing", max_files_per_trigger=1), MetricRun(f"{scratch}/run")
    jobs.smoothed_values_stream(spark, source, run)
    _land(spark, f"{scratch}/landing", 1, rows[40:])
    last = jobs.smoothed_values_stream(spark, source, run).where("msg_offset = 69").first()
    assert last.smoothed == 847_032_947.25 or abs(last.smoothed - 1e30 / 2**70) < 1e-6
    messages = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp, value string")
    final = kv.final_smoothed_state(kv.kept_pairs(kv.parse_pairs(messages))).first()
    assert final.n == 70 and abs(final.smoothed - 1e30 / 2**70) < 1e-6


def test_late_messages_count_and_late_copies_do_not(spark, sf001, scratch):
    base = dt.datetime(2026, 3, 3, 12)
    late = (1, 0, base + dt.timedelta(minutes=6), "k,5")
    batches = [[(0, i, base + dt.timedelta(hours=i), f"k,{i}")] for i in range(4)] + [[late], [(0, 0, base, "k,0"), late]]
    for number, rows in enumerate(batches):
        _land(spark, f"{scratch}/landing", number, rows)
    source = TopicSource(path=f"{scratch}/landing", max_files_per_trigger=1)
    row = jobs.running_mean(spark, sf001, MetricRun(f"{scratch}/run"), source=source).first()
    assert (row.n, row["mean"]) == (5, 2.2)


def test_scan_equals_sequential_fold_across_chunks(spark):
    base = dt.datetime(2026, 3, 3, 9)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 5}"
        rows.append((i % 2, i, base + dt.timedelta(milliseconds=700 * (i // 2)), key, float((i * 7919) % 26)))
    pairs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp, key string, value double")
    init = spark.createDataFrame([("hot", 8.0)], "key string, state double")
    got_rows, states = kv.smooth_scan(pairs, init, block=5)
    got = {(r.topic_partition, r.msg_offset): r.smoothed for r in got_rows.collect()}
    final = {r.key: r.state for r in states.collect()}
    for key in {r[3] for r in rows}:
        ordered = sorted((r for r in rows if r[3] == key), key=lambda r: (r[2], r[0], r[1]))
        s = 8.0 if key == "hot" else 0.0
        for r in ordered:
            s = (s + r[4]) / 2
            assert abs(got[(r[0], r[1])] - s) <= 1e-12 * max(1.0, abs(s))
        assert abs(final[key] - s) <= 1e-12 * max(1.0, abs(s))


def test_state_store_variant_resumes(spark, scratch):
    base = dt.datetime(2026, 3, 3, 9)
    values = [10, 20, 30, 15, 1]
    rows = [(0, i, base + dt.timedelta(seconds=i), f"q,{v}") for i, v in enumerate(values)]
    landing, run = f"{scratch}/landing", MetricRun(f"{scratch}/run")
    source = TopicSource(path=landing, max_files_per_trigger=1)
    _land(spark, landing, 0, rows[:2])
    jobs.smoothed_values_with_state(spark, source, run)
    _land(spark, landing, 1, rows[2:])
    got = {r.msg_offset: r.smoothed for r in jobs.smoothed_values_with_state(spark, source, run).collect()}
    assert [got[i] for i in range(5)] == sequential(values)


def test_running_mean_resumes_and_counts_drops(spark, sf001, scratch):
    import os
    msgs = spark.read.parquet(os.path.join(sf001, "keyed_messages.parquet"))
    cut = msgs.approxQuantile("msg_offset", [0.5], 0.0)[0]
    msgs.where(F.col("msg_offset") <= cut).coalesce(1).write.parquet(f"{scratch}/landing/a")
    run, source = MetricRun(f"{scratch}/run"), TopicSource(path=f"{scratch}/landing", max_files_per_trigger=1)
    jobs.running_mean(spark, sf001, run, source=source)
    msgs.where(F.col("msg_offset") > cut).coalesce(1).write.parquet(f"{scratch}/landing/b")
    assert_same_rows(jobs.running_mean(spark, sf001, run, source=source), sf001, jobs.RUNNING_MEAN_SQL)
    parse_run = MetricRun(f"{scratch}/parse")
    kept = jobs.parse_key_values(spark, sf001, parse_run).count()
    totals = jobs.dropped_payloads(spark, parse_run).first()
    distinct = msgs.select("topic_partition", "msg_offset").distinct().count()
    assert totals.kept == kept and totals.kept + totals.dropped == distinct and totals.dropped > 0


@pytest.mark.parametrize("alpha", [0.5, 0.2, 1.0])
def test_any_factor_and_start_match_sequential_fold(spark, alpha):
    base = dt.datetime(2026, 3, 3, 9)
    rows = [(i % 2, i, base + dt.timedelta(milliseconds=250 * i), "k" if i % 4 else "j", float((i * 31) % 26))
            for i in range(1200)]
    pairs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, msg_time timestamp, key string, value double")
    got_rows, states = kv.smooth_scan(pairs, block=7, alpha=alpha, start_state=7.0)
    got = {(r.topic_partition, r.msg_offset): r.smoothed for r in got_rows.collect()}
    finals = {r.key: r.smoothed for r in kv.final_smoothed_state(pairs, alpha=alpha, initial=7.0).collect()}
    for key in ("j", "k"):
        s = 7.0
        for r in sorted((r for r in rows if r[3] == key), key=lambda r: (r[2], r[0], r[1])):
            s = s * (1 - alpha) + r[4] * alpha
            assert abs(got[(r[0], r[1])] - s) <= 1e-9
        assert abs(finals[key] - s) <= 1e-9


def test_fail_mode_names_the_message(spark):
    # Made-up messages for the test, one broken on purpose.
    msgs = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 3, 9), "a,1"), (0, 2, dt.datetime(2026, 3, 3, 9), "b;2")],
                                 "topic_partition int, msg_offset long, msg_time timestamp, value string")
    assert kv.kept_pairs(kv.parse_pairs(msgs)).count() == 1
    with pytest.raises(Exception, match="partition 0 offset 2"):
        kv.kept_pairs(kv.parse_pairs(msgs), on_error="fail").collect()


def test_captured_smoothing_values(spark):
    # From a known state, these inputs give these smoothed values exactly.
    start, inputs = 9.837227850937385, [15, 1, 25, 15, 11]
    expected = [12.418613925468692, 6.709306962734346, 15.854653481367173, 15.427326740683586, 13.213663370341793]
    base = dt.datetime(2026, 3, 3, 9)
    pairs = spark.createDataFrame([(0, i, base + dt.timedelta(seconds=i), "q", float(v)) for i, v in enumerate(inputs)],
                                  "topic_partition int, msg_offset long, msg_time timestamp, key string, value double")
    init = spark.createDataFrame([("q", start)], "key string, state double")
    rows, _ = kv.smooth_scan(pairs, init)
    got = [r.smoothed for r in rows.orderBy("msg_offset").collect()]
    assert all(abs(g - e) <= 1e-12 for g, e in zip(got, expected)) and len(got) == 5
    s, exact = start, []
    for v in inputs:
        s = (s + v) / 2
        exact.append(s)
    assert exact == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_goes_on_from_a_backfill(spark, request, which, scratch):
    """A backfill of the first two thirds and a stream over everything, in two runs, equal one run over everything."""
    folder = request.getfixturevalue(which)
    messages = spark.read.parquet(f"{folder}/keyed_messages.parquet")
    lo, hi = messages.agg(F.min("msg_time"), F.max("msg_time")).first()
    borders = [lo + (hi - lo) * 2 / 3, lo + (hi - lo) * 5 / 6, hi]
    run, source = jobs.MetricRun(f"{scratch}/run"), TopicSource(path=f"{scratch}/landing", max_files_per_trigger=1)
    early = messages.where(F.col("msg_time") <= borders[0])
    jobs.backfill_smoothed_values(early, run)
    early.coalesce(1).write.parquet(f"{scratch}/landing/0")
    for number, (after, until) in enumerate(zip(borders, borders[1:]), 1):
        messages.where((F.col("msg_time") > after) & (F.col("msg_time") <= until)).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        found = jobs.smoothed_values_stream(spark, source, run)
    assert_same_rows(found, folder, jobs.SMOOTHED_VALUES_SQL)
