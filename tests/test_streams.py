import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import edits as jobs
from tidemark.sources.topics import TopicSource
from tidemark.streaming import edits as metrics
from tidemark.streaming import sinks

from .oracle import assert_same_rows

MESSAGE_SCHEMA = "topic_partition int, msg_offset long, msg_time timestamp, value string"
BASE = dt.datetime(2024, 1, 1)


def land(spark, landing, batch_no, rows):
    """Land one micro-batch of messages as its own Parquet file (landed in order)."""
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/batch-{batch_no:04d}")


def edit_message(offset, seconds, bot=True, user="u"):
    payload = json.dumps({"id": offset, "title": f"T{offset}", "user": user, "bot": bot,
                          "timestamp": int((BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc).timestamp())})
    return (0, offset, BASE + dt.timedelta(seconds=offset), payload)


def test_late_events_dropped_in_update_mode_and_counted_in_complete_mode(spark, scratch):
    landing = f"{scratch}/landing"
    offset = 0
    for batch_no, seconds in enumerate([[10], [600], [620], [20, 590]]):
        rows = []
        for s in seconds:
            offset += 1
            rows.append(edit_message(offset, s))
        land(spark, landing, batch_no, rows)
    source = TopicSource(path=landing, max_files_per_trigger=1)
    update = jobs.late_filtered_minute_counts(spark, source, jobs.MetricRun(f"{scratch}/update"))
    assert {r.window_start.minute: r.n for r in update.collect()} == {0: 1, 9: 1, 10: 2}
    complete = jobs.run_snapshot_metric(spark, source, metrics.edits_per_window, jobs.MetricRun(f"{scratch}/complete"))
    assert {r.window_start.minute: r.n for r in complete.collect()} == {0: 2, 9: 1, 10: 2}


def _land_table_in_slices(spark, folder, landing, table="edit_stream", slices=4):
    msgs = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    lo, hi = msgs.agg(F.min("msg_time"), F.max("msg_time")).first()
    step = (hi - lo) / slices
    for i in range(slices):
        start, end = lo + step * i, (lo + step * (i + 1) if i < slices - 1 else hi + dt.timedelta(seconds=1))
        (msgs.where((F.col("msg_time") >= start) & (F.col("msg_time") < end)).coalesce(1)
         .write.parquet(f"{landing}/slice-{i:03d}"))


def test_replay_in_several_batches_with_restart_equals_batch(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    _land_table_in_slices(spark, sf001, f"{scratch}/all")
    parts = sorted(os.listdir(f"{scratch}/all"))
    run = jobs.MetricRun(f"{scratch}/run")
    source = TopicSource(path=landing, max_files_per_trigger=1)
    # First half of the slices, stop, then the rest with the same checkpoint.
    os.makedirs(landing)
    for name in parts[:2]:
        os.rename(f"{scratch}/all/{name}", f"{landing}/{name}")
    jobs.run_snapshot_metric(spark, source, metrics.bot_counts, run)
    for name in parts[2:]:
        os.rename(f"{scratch}/all/{name}", f"{landing}/{name}")
    final = jobs.run_snapshot_metric(spark, source, metrics.bot_counts, run)
    assert_same_rows(final, sf001, jobs.BOT_COUNTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_edit_table_once_per_message(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.parse_edit_stream(spark, folder), folder, jobs.EDIT_TABLE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_edit_cells(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.stream_edits_to_cells(spark, folder), folder, jobs.EDIT_CELLS_SQL)


def brute_force_feed(body):
    """Brute-force parse, line by line."""
    events, blocks = [], body.split("\n\n")
    for block in blocks[:-1]:
        kind, data = None, []
        for line in block.split("\n"):
            if line.startswith(":"):
                continue
            if line.startswith("event:"):
                kind = line[len("event:"):].removeprefix(" ")
            elif line.startswith("data:"):
                data.append(line[len("data:"):].removeprefix(" "))
        if (kind is None or kind == "message") and data:
            events.append("\n".join(data))
    return events


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_capture_matches_line_parse(spark, request, which):
    import duckdb
    folder = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in jobs.ingest_feed_capture(spark, folder).collect())
    bodies = duckdb.connect().execute(
        f"SELECT capture_id, body FROM read_parquet('{folder}/feed_capture.parquet')").fetchall()
    want = sorted((cid, i + 1, p) for cid, body in bodies for i, p in enumerate(brute_force_feed(body)))
    assert got == want and got


def test_feed_parser_edge_cases(spark):
    from tidemark.sources.feed import extract_feed_events
    # Made-up capture bodies for the test.
    bodies = [
        (1, "event: message\nid: 1\ndata: {\"a\": 1}\n\n:ok\n\nevent: message\ndata: {\"b\":\ndata: 2}\n\ndata: cut"),
        (2, ": heartbeat\n\nevent: other\ndata: x\n\ndata:no-space\n\n"),
        (3, ""),
    ]
    df = spark.createDataFrame(bodies, "capture_id long, body string")
    got = [tuple(r) for r in extract_feed_events(df).orderBy("capture_id", "event_no").collect()]
    assert got == [(1, 1, '{"a": 1}'), (1, 2, '{"b":\n2}'), (2, 1, "no-space")]


def test_service_sinks(spark, sf0001, scratch):
    out = jobs.publish_edit_metrics(spark, sf0001, f"{scratch}/service")
    rows = {(r.metric, r.sink): r.rows for r in out.collect()}
    assert len(rows) == 8
    batch_windows = metrics.edits_per_window(jobs.decoded_edits(spark, sf0001)).count()
    assert rows[("edits_per_window", "snapshot")] == batch_windows
    assert rows[("edits_per_window", "topic")] >= batch_windows
    sample = sinks.read_messages(spark, f"{scratch}/service/topics/bot_counts").first().value
    assert set(json.loads(sample)) == {"window_start", "window_end", "bots", "non_bots"}


def test_capture_files_stream(spark, scratch):
    from tidemark.sources.feed import extract_feed_events, read_capture_files
    os.makedirs(f"{scratch}/captures")
    # Made-up capture files for the test.
    with open(f"{scratch}/captures/a.sse", "w") as fh:
        fh.write("event: message\ndata: {\"id\": 1}\n\n:ok\n\nevent: message\ndata: {\"id\":\ndata: 2}\n\ndata: cut")
    with open(f"{scratch}/captures/b.sse", "w") as fh:
        fh.write("data: {\"id\": 3}\n\n")
    events = extract_feed_events(read_capture_files(spark, f"{scratch}/captures"), keys=["capture"])
    out = f"{scratch}/out"
    sinks.run_until_caught_up(events.writeStream.outputMode("append").foreachBatch(sinks.append_writer(out)),
                              f"{scratch}/ck")
    got = sorted((os.path.basename(r.capture), r.event_no, r.payload) for r in spark.read.parquet(out).collect())
    assert got == [("a.sse", 1, '{"id": 1}'), ("a.sse", 2, '{"id":\n2}'), ("b.sse", 1, '{"id": 3}')]


def test_edit_table_resumes_without_loss_or_copies(spark, sf001, scratch):
    _land_table_in_slices(spark, sf001, f"{scratch}/all", slices=3)
    parts = sorted(os.listdir(f"{scratch}/all"))
    landing, run = f"{scratch}/landing", jobs.MetricRun(f"{scratch}/run")
    source = TopicSource(path=landing, max_files_per_trigger=1)
    os.makedirs(landing)
    os.rename(f"{scratch}/all/{parts[0]}", f"{landing}/{parts[0]}")
    jobs.parse_edit_stream(spark, sf001, run, source=source)
    for name in parts[1:]:
        os.rename(f"{scratch}/all/{name}", f"{landing}/{name}")
    # The first slice lands again, as a redelivery of whole files.
    spark.read.parquet(f"{landing}/{parts[0]}").coalesce(1).write.parquet(f"{landing}/again")
    final = jobs.parse_edit_stream(spark, sf001, run, source=source)
    assert_same_rows(final, sf001, jobs.EDIT_TABLE_SQL)


def test_table_written_as_folder_streams_too(spark, sf0001, scratch):
    from tidemark.tables import is_folder, read_table
    read_table(spark, sf0001, "edit_stream").write.parquet(f"{scratch}/edit_stream.parquet")
    assert is_folder(spark, f"{scratch}/edit_stream.parquet")
    assert not is_folder(spark, f"{sf0001}/edit_stream.parquet")
    from_folder = jobs.edits_per_window(spark, scratch)
    from_file = jobs.edits_per_window(spark, sf0001)
    assert sorted(map(tuple, from_folder.collect())) == sorted(map(tuple, from_file.collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_capture_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.ingest_feed_capture(spark, folder), folder, jobs.FEED_EVENTS_SQL)


def test_service_runs_continuously_until_stopped(spark, sf0001, scratch):
    from tidemark.streaming.service import EditAnalyticsService
    service = EditAnalyticsService(spark, jobs.edit_source(sf0001), f"{scratch}/live", trigger_interval="1 second")
    queries = service.start()
    try:
        for query in queries:
            query.processAllAvailable()
        assert all(q.isActive for q in queries) and len(queries) == 9
    finally:
        service.stop()
    assert not any(q.isActive for q in queries)
    rows = {(r.metric, r.sink): r.rows for r in service.summary().collect()}
    batch = metrics.edits_per_window(jobs.decoded_edits(spark, sf0001)).count()
    assert rows[("edits_per_window", "snapshot")] == batch


def test_edit_quarantine_holds_the_malformed(spark, odd, scratch):
    run = jobs.MetricRun(f"{scratch}/edit-run")
    table = jobs.parse_edit_stream(spark, odd, run)
    bad = jobs.quarantined_edits(spark, run)
    assert bad.count() == table.where("malformed").count() > 0
    assert bad.where("raw is not null").count() > 0


def test_edit_cells_resume_across_a_stop(spark, sf001, scratch):
    _land_table_in_slices(spark, sf001, f"{scratch}/all", slices=3)
    parts = sorted(os.listdir(f"{scratch}/all"))
    landing, run = f"{scratch}/landing", jobs.MetricRun(f"{scratch}/run")
    source = TopicSource(path=landing, max_files_per_trigger=1)
    os.makedirs(landing)
    os.rename(f"{scratch}/all/{parts[0]}", f"{landing}/{parts[0]}")
    jobs.stream_edits_to_cells(spark, sf001, run, source=source)
    for name in parts[1:]:
        os.rename(f"{scratch}/all/{name}", f"{landing}/{name}")
    assert_same_rows(jobs.stream_edits_to_cells(spark, sf001, run, source=source), sf001, jobs.EDIT_CELLS_SQL)


def test_published_feed_is_a_topic_the_edit_jobs_read(spark, sf001, scratch):
    run = jobs.MetricRun(f"{scratch}/feed")
    payloads = jobs.ingest_feed_capture(spark, sf001, run)
    n = payloads.count()
    topic = TopicSource(path=run.topic)
    offsets = sorted(r.msg_offset for r in spark.read.parquet(run.topic).select("msg_offset").collect())
    assert offsets == list(range(1, n + 1))
    table = jobs.parse_edit_stream(spark, sf001, jobs.MetricRun(f"{scratch}/edits"), source=topic)
    assert table.count() == n and table.where("not malformed").count() > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_minute_metrics_from_the_feed(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.feed_to_minute_metrics(spark, folder), folder, jobs.FEED_MINUTE_METRICS_SQL)


def test_captures_that_land_again_change_nothing(spark, sf001, scratch):
    """All captures land a second time under new ids, half of them after a stop."""
    captures = spark.read.parquet(f"{sf001}/feed_capture.parquet")
    captures.repartition(3).write.parquet(f"{scratch}/feed_capture.parquet")
    run = jobs.MetricRun(f"{scratch}/run")
    first = jobs.feed_to_minute_metrics(spark, scratch, run).collect()
    again = captures.withColumn("capture_id", F.col("capture_id") + 1_000_000)
    again.write.mode("append").parquet(f"{scratch}/feed_capture.parquet")
    assert sorted(jobs.feed_to_minute_metrics(spark, scratch, run).collect()) == sorted(first)
    offsets = [row.msg_offset for row in spark.read.parquet(run.topic).collect()]
    assert sorted(offsets) == list(range(1, len(offsets) + 1))
