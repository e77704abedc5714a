"""Recent-change jobs: decode the edit topic and compute windowed metrics, as streams or batches.

Streaming jobs read the landed ``edit_stream`` topic as a stream, run until
they have caught up with everything available, keep their state and output
under a new run folder of the checkpoint root, and return the final result.
Running the same writer again with the same checkpoint resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import number_rows
from tidemark.session import run_folder
from tidemark.sources.feed import identified_feed_events, once_per_event
from tidemark.sources.topics import TopicSource, read_topic, read_topic_batch
from tidemark.streaming import edits as metrics
from tidemark.streaming import sinks
from tidemark.streaming.levels import LevelledTable
from tidemark.streaming.edits import EDIT_TABLE_SCHEMA
from tidemark.tables import read_table_stream

EDIT_TOPIC = "edit_stream"


def edit_source(folder: str) -> TopicSource:
    """The landed edit topic of a table folder."""
    return TopicSource(folder=folder, table=EDIT_TOPIC)


def land_decoded_edits(spark: SparkSession, source: TopicSource, table: str, checkpoint: str) -> None:
    """First hop: decode the topic once into a Parquet edit table, each message once.

    Spark's file sink commits every micro-batch atomically to the table's
    log, so readers, batch or streaming, never see a partial or repeated batch.
    """
    decoded = metrics.decoded_edit_table(read_topic(spark, source))
    sinks.run_until_caught_up(
        decoded.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def edit_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """The landed edit table as a stream, with its declared schema."""
    return spark.readStream.schema(EDIT_TABLE_SCHEMA).parquet(table)


def read_edit_table(spark: SparkSession, table: str) -> DataFrame:
    """The landed edit table as a batch (only committed micro-batches)."""
    return spark.read.schema(EDIT_TABLE_SCHEMA).parquet(table)


def decoded_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Batch: every distinct landed message with its decoded fields."""
    return metrics.decode_messages(read_topic_batch(spark, folder, EDIT_TOPIC))


@dataclass(frozen=True)
class MetricRun:
    """Folders of one streaming metric run."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def edits(self) -> str:
        return f"{self.root}/edits"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/checkpoints/{sink}"


def run_snapshot_metric(spark: SparkSession, source: TopicSource,
                        metric: Callable[[DataFrame], DataFrame], run: MetricRun,
                        publish: bool = False) -> DataFrame:
    """Count ``metric`` over the topic, and optionally publish changed rows as JSON messages to the run's topic folder.

    The topic is decoded once into the run's edit table, from which the metric
    streams.  Each trigger counts its new edits, late ones included, and stores
    only those counts; the result merges them.
    """
    land_decoded_edits(spark, source, run.edits, run.checkpoint("edits"))
    counts = LevelledTable(run.counts, metrics.merge_counts)
    sinks.run_until_caught_up(
        edit_table_stream(spark, run.edits).writeStream.foreachBatch(lambda batch, batch_id: counts.add(metric(batch), batch_id)),
        run.checkpoint("counts"))
    if publish:
        changed = metric(metrics.metric_input(edit_table_stream(spark, run.edits)))
        sinks.run_until_caught_up(
            changed.writeStream.outputMode("update").foreachBatch(sinks.topic_writer(run.topic)),
            run.checkpoint("topic"))
    found = counts.read(spark)
    return metric(read_edit_table(spark, run.edits)) if found is None else found


def _run(spark: SparkSession, label: str, run: MetricRun | None) -> MetricRun:
    return run or MetricRun(run_folder(spark, label))


def edits_per_user(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Edits per one-minute window, user and bot flag, streamed; the final counts."""
    return run_snapshot_metric(spark, edit_source(folder), metrics.edits_per_user,
                               _run(spark, "edits-per-user", run))


def edits_per_window(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Edit events per one-minute window, streamed and published; the final counts."""
    return run_snapshot_metric(spark, edit_source(folder), metrics.edits_per_window,
                               _run(spark, "edits-per-window", run), publish=True)


def bot_counts(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Bot and non-bot edits per one-minute window, streamed and published; the final counts."""
    return run_snapshot_metric(spark, edit_source(folder), metrics.bot_counts,
                               _run(spark, "bot-counts", run), publish=True)


def bot_share(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Share of bot edits among flagged edits per one-minute window, streamed; the final result."""
    return run_snapshot_metric(spark, edit_source(folder), metrics.bot_share, _run(spark, "bot-share", run))


def edits_per_id(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Messages per ten-minute window and edit id, streamed and published; the final counts."""
    return run_snapshot_metric(spark, edit_source(folder), metrics.edits_per_id,
                               _run(spark, "edits-per-id", run), publish=True)


def edits_hourly_rollup(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Per-minute counts kept by the stream, rolled up into hours at every trigger.

    The minute counts are a complete-mode streaming aggregate (late events
    still count); the hourly totals are a second aggregation over each
    trigger's full minute table, so no chained streaming aggregation is needed.
    """
    run = _run(spark, "edits-hourly-rollup", run)
    land_decoded_edits(spark, edit_source(folder), run.edits, run.checkpoint("edits"))
    minutes = metrics.edits_per_window(metrics.metric_input(edit_table_stream(spark, run.edits)))
    write_hours = sinks.snapshot_writer(run.snapshots)

    def roll(batch: DataFrame, batch_id: int) -> None:
        write_hours(metrics.rollup_windows(batch.select("window_start", "n")), batch_id)

    sinks.run_until_caught_up(minutes.writeStream.outputMode("complete").foreachBatch(roll),
                              run.checkpoint("snapshot"))
    schema = "hour_start timestamp, hour_end timestamp, n long, minutes long"
    return sinks.latest_snapshot(spark, run.snapshots, spark.createDataFrame([], schema).schema)


METRIC_TOPICS = {"articles": metrics.edits_per_window, "users": metrics.edits_per_user, "bots": metrics.bot_counts}
METRIC_MESSAGE = "window_start timestamp, window_end timestamp, user string, bot boolean, n long, bots long, non_bots long"


def edit_metric_topics(spark: SparkSession, folder: str, run: MetricRun | None = None,
                       source: TopicSource | None = None) -> DataFrame:
    """Publish edits per window, per user and per bot flag to three topics; return the last message of every group.

    Each trigger publishes only the rows it added or changed, as JSON.  Late
    edits still count, so the state keeps every window.
    """
    run = _run(spark, "edit-metric-topics", run)
    land_decoded_edits(spark, source or edit_source(folder), run.edits, run.checkpoint("edits"))
    latest = []
    for topic, metric in METRIC_TOPICS.items():
        changed = metric(metrics.timed(edit_table_stream(spark, run.edits)))
        sinks.run_until_caught_up(
            changed.writeStream.outputMode("update").foreachBatch(sinks.topic_writer(f"{run.topic}/{topic}")), run.checkpoint(topic))
        messages = sinks.read_messages(spark, f"{run.topic}/{topic}").select(F.from_json("value", METRIC_MESSAGE).alias("m"), "batch_id")
        last = messages.groupBy("m.window_start", "m.user", "m.bot").agg(F.max_by("m", "batch_id").alias("m"))
        latest.append(last.select(F.lit(topic).alias("topic"), "m.*"))
    return reduce(DataFrame.unionByName, latest)


def trending_articles(spark: SparkSession, folder: str, run: MetricRun | None = None,
                      length: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """The ten most edited articles of every sliding window, streamed; ranked anew at every trigger."""
    run = _run(spark, "trending-articles", run)
    land_decoded_edits(spark, edit_source(folder), run.edits, run.checkpoint("edits"))
    counts = metrics.edits_per_article(metrics.metric_input(edit_table_stream(spark, run.edits)), length, slide)
    write_ranks = sinks.snapshot_writer(run.snapshots)

    def rank(batch: DataFrame, batch_id: int) -> None:
        write_ranks(metrics.top_articles(batch), batch_id)

    sinks.run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(rank), run.checkpoint("snapshot"))
    schema = "window_start timestamp, window_end timestamp, rank int, title string, edits long"
    return sinks.latest_snapshot(spark, run.snapshots, spark.createDataFrame([], schema).schema)


def edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of activity of every user, parted by pauses of half an hour or more."""
    return metrics.edit_sessions(decoded_edits(spark, folder))


def editor_retention(spark: SparkSession, folder: str, period: str = "1 hour") -> DataFrame:
    """Whether new editors come back: users first seen in a period who edit in each later one."""
    return metrics.retention(decoded_edits(spark, folder), period)


def edits_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Edit counts per minute, hour, day, week, month and year."""
    return metrics.edits_per_period(decoded_edits(spark, folder))


def articles_changed_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct articles changed, and edits, per minute, hour, day, week, month and year."""
    return metrics.articles_changed_per_period(decoded_edits(spark, folder))


def bot_share_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly edits split into bot, non-bot and unflagged, with the bot share."""
    return metrics.bot_share_per_hour(decoded_edits(spark, folder))


def edit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Title, event time and log action comment of every distinct message."""
    return metrics.edit_log(decoded_edits(spark, folder))


def edits_per_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly activity per wiki: edits, distinct editors and bot edits."""
    return metrics.edits_per_wiki(decoded_edits(spark, folder))


def edits_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly edits per change type."""
    return metrics.edits_per_type(decoded_edits(spark, folder))


def top_editors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most edits over the whole stream."""
    return metrics.top_editors(decoded_edits(spark, folder), 10)


# DuckDB statements over the landed ``edit_stream``: one row per message, the
# JSON fields taken only when they have the expected JSON type.
_DECODE_MESSAGES = """
), parsed AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM msgs
), decoded AS (
  SELECT topic_partition, msg_offset, msg_time,
         CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
         CASE WHEN json_type(j, '$.user') = 'VARCHAR' THEN json_extract_string(j, '$.user') END AS "user",
         CASE WHEN json_type(j, '$.bot') = 'BOOLEAN' THEN json_extract(j, '$.bot')::BOOLEAN END AS bot,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) * 1000000)
              WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END AS event_time,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.log_action_comment') = 'VARCHAR'
              THEN json_extract_string(j, '$.log_action_comment') END AS log_action_comment,
         CASE WHEN json_type(j, '$.wiki') = 'VARCHAR' THEN json_extract_string(j, '$.wiki') END AS wiki,
         CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
         j IS NULL AS malformed
  FROM parsed
), timed AS (
  SELECT *, epoch_us(event_time) AS us FROM decoded WHERE event_time IS NOT NULL
)
"""

DECODED_EDITS_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic_partition, msg_offset) topic_partition, msg_offset,
         timezone('UTC', msg_time) AS msg_time, value
  FROM edit_stream
""" + _DECODE_MESSAGES

EDIT_LOG_SQL = DECODED_EDITS_SQL + """
SELECT topic_partition, msg_offset, title, event_time, log_action_comment FROM decoded
"""

EDIT_TABLE_SQL = DECODED_EDITS_SQL + """
SELECT topic_partition, msg_offset, msg_time, title, "user", bot, event_time, id, malformed FROM decoded
"""

EDITS_PER_WIKI_SQL = DECODED_EDITS_SQL + """
SELECT make_timestamp((us // 3600000000) * 3600000000) AS hour_start, wiki, count(*)::BIGINT AS edits,
       count(DISTINCT "user")::BIGINT AS editors, count(*) FILTER (WHERE bot)::BIGINT AS bot_edits
FROM timed GROUP BY ALL
"""

EDITS_PER_TYPE_SQL = DECODED_EDITS_SQL + """
SELECT make_timestamp((us // 3600000000) * 3600000000) AS hour_start, type, count(*)::BIGINT AS n
FROM timed GROUP BY ALL
"""

TOP_EDITORS_SQL = DECODED_EDITS_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, "user")::INTEGER AS rank, "user", count(*)::BIGINT AS edits,
       count(*) FILTER (WHERE bot)::BIGINT AS bot_edits
FROM decoded WHERE "user" IS NOT NULL GROUP BY "user" ORDER BY rank LIMIT 10
"""

TRENDING_ARTICLES_SQL = DECODED_EDITS_SQL + """
, slid AS (
  SELECT (us // 60000000 - k) * 60000000 AS s, title FROM timed, range(10) r(k) WHERE title IS NOT NULL
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end,
       row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, title)::INTEGER AS rank, title, count(*)::BIGINT AS edits
FROM slid GROUP BY s, title QUALIFY rank <= 10
"""

EDIT_SESSIONS_SQL = DECODED_EDITS_SQL + """
, followed AS (
  SELECT "user", title, event_time, us, lag(us) OVER (PARTITION BY "user" ORDER BY us) AS before FROM timed WHERE "user" IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR us - before >= 1800000000) OVER (PARTITION BY "user" ORDER BY us) AS session
  FROM followed
)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS edits,
       count(DISTINCT title)::BIGINT AS articles
FROM numbered GROUP BY "user", session
"""

EDITOR_RETENTION_SQL = DECODED_EDITS_SQL + """
, active AS (
  SELECT "user", us // 3600000000 AS hour, count(*) AS edits FROM timed WHERE "user" IS NOT NULL GROUP BY ALL
), cohorts AS (
  SELECT "user", min(hour) AS first FROM active GROUP BY "user"
), sizes AS (
  SELECT first, count(*) AS n FROM cohorts GROUP BY first
)
SELECT make_timestamp(first * 3600000000) AS cohort_start, (hour - first)::INTEGER AS periods_later, n::BIGINT AS cohort_users,
       count(*)::BIGINT AS users, count(*) / n AS share, sum(edits)::BIGINT AS edits
FROM active JOIN cohorts USING ("user") JOIN sizes USING (first) GROUP BY first, hour, n
"""

_MINUTE = "make_timestamp((us // 60000000) * 60000000)"
_MINUTE_END = "make_timestamp((us // 60000000) * 60000000 + 60000000)"

EDITS_PER_USER_SQL = DECODED_EDITS_SQL + f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, "user", bot, count(*)::BIGINT AS n
FROM timed GROUP BY ALL
"""

EDITS_PER_WINDOW_SQL = DECODED_EDITS_SQL + f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, count(*)::BIGINT AS n FROM timed GROUP BY ALL
"""

BOT_COUNTS_SQL = DECODED_EDITS_SQL + f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end,
       sum(CASE WHEN bot THEN 1 END)::BIGINT AS bots, sum(CASE WHEN NOT bot THEN 1 END)::BIGINT AS non_bots
FROM timed GROUP BY ALL
"""

EDIT_METRIC_TOPICS_SQL = f"""
SELECT 'articles' AS topic, window_start, window_end, NULL::VARCHAR AS "user", NULL::BOOLEAN AS bot, n, NULL::BIGINT AS bots, NULL::BIGINT AS non_bots
FROM ({EDITS_PER_WINDOW_SQL})
UNION ALL SELECT 'users', window_start, window_end, "user", bot, n, NULL, NULL FROM ({EDITS_PER_USER_SQL})
UNION ALL SELECT 'bots', window_start, window_end, NULL, NULL, NULL, bots, non_bots FROM ({BOT_COUNTS_SQL})
"""

BOT_SHARE_SQL = """
SELECT *, bots::DOUBLE / (bots + non_bots) AS share FROM (""" + BOT_COUNTS_SQL + ")"

EDITS_PER_ID_SQL = DECODED_EDITS_SQL + """
SELECT make_timestamp((us // 600000000) * 600000000) AS window_start,
       make_timestamp((us // 600000000) * 600000000 + 600000000) AS window_end, id, count(*)::BIGINT AS n
FROM timed GROUP BY ALL
"""

EDITS_HOURLY_ROLLUP_SQL = DECODED_EDITS_SQL + """
SELECT make_timestamp((us // 3600000000) * 3600000000) AS hour_start,
       make_timestamp((us // 3600000000) * 3600000000 + 3600000000) AS hour_end,
       count(*)::BIGINT AS n, count(DISTINCT us // 60000000)::BIGINT AS minutes
FROM timed GROUP BY ALL
"""

_PERIODS = """
, periods AS (
  SELECT g.grain, CASE g.grain
           WHEN 'minute' THEN date_trunc('minute', event_time) WHEN 'hour' THEN date_trunc('hour', event_time)
           WHEN 'day' THEN date_trunc('day', event_time) WHEN 'week' THEN date_trunc('week', event_time)
           WHEN 'month' THEN date_trunc('month', event_time) ELSE date_trunc('year', event_time) END AS period_start,
         title
  FROM timed, (VALUES ('minute'), ('hour'), ('day'), ('week'), ('month'), ('year')) g(grain)
)
"""

EDITS_PER_PERIOD_SQL = DECODED_EDITS_SQL + _PERIODS + """
SELECT grain, period_start::TIMESTAMP AS period_start, count(*)::BIGINT AS n FROM periods GROUP BY ALL
"""

ARTICLES_CHANGED_PER_PERIOD_SQL = DECODED_EDITS_SQL + _PERIODS + """
SELECT grain, period_start::TIMESTAMP AS period_start, count(DISTINCT title)::BIGINT AS articles,
       count(*)::BIGINT AS edits
FROM periods WHERE title IS NOT NULL GROUP BY ALL
"""

BOT_SHARE_PER_HOUR_SQL = DECODED_EDITS_SQL + """
SELECT make_timestamp((us // 3600000000) * 3600000000) AS hour_start, count(*)::BIGINT AS edits,
       count(*) FILTER (WHERE bot)::BIGINT AS bots, count(*) FILTER (WHERE NOT bot)::BIGINT AS non_bots,
       count(*) FILTER (WHERE bot IS NULL)::BIGINT AS unflagged,
       CASE WHEN count(*) FILTER (WHERE bot IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE bot))::DOUBLE / count(*) FILTER (WHERE bot IS NOT NULL) END AS share
FROM timed GROUP BY ALL
"""


def parse_edit_stream(spark: SparkSession, folder: str, run: MetricRun | None = None,
                      source: TopicSource | None = None) -> DataFrame:
    """Decode the topic as a stream into a clean edit table, once per message.

    Malformed messages are flagged in the table and copied, with their raw
    text, to a quarantine table by a second exactly-once query that streams
    from the edit table.  Returns the edit table.
    """
    run = run or MetricRun(run_folder(spark, "edit-table"))
    land_decoded_edits(spark, source or edit_source(folder), run.edits, run.checkpoint("edits"))
    quarantine = (edit_table_stream(spark, run.edits).where(F.col("malformed"))
                  .select("topic_partition", "msg_offset", "msg_time", "raw"))
    sinks.run_until_caught_up(
        quarantine.writeStream.format("parquet").option("path", run.quarantine).outputMode("append"),
        run.checkpoint("quarantine"))
    return metrics.edit_table(read_edit_table(spark, run.edits))


def quarantined_edits(spark: SparkSession, run: MetricRun) -> DataFrame:
    """Malformed messages of an edit-table run, with their raw text."""
    return spark.read.schema("topic_partition int, msg_offset long, msg_time timestamp, raw string") \
        .parquet(run.quarantine)


def stream_edits_to_cells(spark: SparkSession, folder: str, run: MetricRun | None = None,
                          source: TopicSource | None = None) -> DataFrame:
    """Store every decoded edit's fields as cells keyed by edit id, as the stream arrives.

    Each micro-batch appends its cell versions under its batch id (a replay
    overwrites only its own folder); the store's contents are the newest
    version of every cell.
    """
    run = run or MetricRun(run_folder(spark, "edit-cells"))
    decoded = metrics.decode_payloads(read_topic(spark, source or edit_source(folder)))
    cells = metrics.edit_cells(decoded)
    store = f"{run.root}/cells"
    sinks.run_until_caught_up(
        cells.writeStream.outputMode("append").foreachBatch(sinks.append_writer(store)),
        run.checkpoint("cells"))
    return metrics.newest_cells(sinks.all_batches(spark, store, cells.schema))


def late_filtered_minute_counts(spark: SparkSession, source: TopicSource,
                                run: MetricRun | None = None) -> DataFrame:
    """Per-minute edit counts in update mode behind a one-minute watermark.

    Events for windows the watermark has closed are dropped and those
    windows' state is freed.  Every trigger appends the windows it changed;
    the result is each window's last update.
    """
    run = run or MetricRun(run_folder(spark, "late-edit-filter"))
    counts = metrics.edits_per_window(metrics.late_dropping_edits(read_topic(spark, source)))
    sinks.run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(sinks.append_writer(f"{run.root}/updates")),
        run.checkpoint("updates"))
    updates = sinks.all_batches(spark, f"{run.root}/updates", counts.schema)
    last = updates.groupBy("window_start").agg(F.max_by(F.struct("window_end", "n"), "batch_id").alias("_u"))
    return last.select("window_start", F.col("_u.window_end").alias("window_end"), F.col("_u.n").alias("n"))


def publish_edit_metrics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the edit-analytics service over everything landed so far and report its sinks."""
    from tidemark.streaming.service import EditAnalyticsService

    service = EditAnalyticsService(spark, edit_source(folder), root or run_folder(spark, "edit-service"))
    service.catch_up()
    return service.summary()


PUBLISHED_EVENT = "topic_partition int, msg_offset long, msg_time timestamp, value string, capture_id long, event_no int"


def publish_feed_events(spark: SparkSession, events: DataFrame, run: MetricRun) -> None:
    """Publish a stream of feed events as numbered messages to the run's topic folder.

    Each micro-batch numbers its events in capture order, continuing from the
    offset the previous batch ended at (kept in a one-row table per batch id),
    and writes them as landed messages ``(topic_partition, msg_offset, msg_time,
    value)`` that the edit jobs read with ``TopicSource(path=...)``.  A replayed
    batch rewrites its own folders with the same offsets.
    """
    offsets_root = f"{run.root}/offsets"
    offsets_schema = spark.createDataFrame([], "next_offset long").schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        earlier_batches = sinks.all_batches(spark, offsets_root, offsets_schema).where(F.col("batch_id") < batch_id)
        base = earlier_batches.agg(F.max_by("next_offset", "batch_id")).first()[0] or 0
        numbered = number_rows(batch, ["capture_id", "event_no"], "_place")
        messages = numbered.select(
            F.lit(0).alias("topic_partition"), (F.lit(base) + F.col("_place")).cast("long").alias("msg_offset"),
            F.col("captured_at").alias("msg_time"), F.col("payload").alias("value"), "capture_id", "event_no")
        messages.write.mode("overwrite").parquet(sinks.batch_folder(run.topic, batch_id))
        total = spark.read.parquet(sinks.batch_folder(run.topic, batch_id)).count()
        spark.createDataFrame([(base + total,)], offsets_schema).write.mode("overwrite") \
            .parquet(sinks.batch_folder(offsets_root, batch_id))
        batch.unpersist()

    sinks.run_until_caught_up(events.writeStream.outputMode("append").foreachBatch(publish), run.checkpoint("feed"))


def capture_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The events of all landed feed captures, as a stream."""
    captures = read_table_stream(spark, folder, "feed_capture")
    return identified_feed_events(captures, "body", ["capture_id", "captured_at"])


def ingest_feed_capture(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Extract edit payloads from landed feed captures and publish each as one topic message.

    Returns the published ``(capture_id, event_no, payload)`` rows.
    """
    run = _run(spark, "feed-ingest", run)
    publish_feed_events(spark, capture_stream(spark, folder).drop("event_id"), run)
    published = sinks.all_batches(spark, run.topic, spark.createDataFrame([], PUBLISHED_EVENT).schema)
    return published.select("capture_id", "event_no", F.col("value").alias("payload"))


def feed_to_minute_metrics(spark: SparkSession, folder: str, run: MetricRun | None = None) -> DataFrame:
    """Edits and bot edits per minute, from landed feed captures by way of the edit topic.

    Captures may overlap or land again: each event is published once.  The
    metrics read the topic that the first step publishes, as they would any other.
    """
    run = _run(spark, "feed-metrics", run)
    publish_feed_events(spark, once_per_event(capture_stream(spark, folder)), run)
    return run_snapshot_metric(spark, TopicSource(path=run.topic), metrics.edits_and_bots, run)


EDIT_CELLS_SQL = DECODED_EDITS_SQL + """
, fields AS (
  SELECT CAST(id AS VARCHAR) AS row_key, msg_time, topic_partition, msg_offset,
         title, "user", CASE WHEN bot THEN 'true' WHEN NOT bot THEN 'false' END AS bot,
         strftime(event_time, '%Y-%m-%d %H:%M:%S') AS "timestamp", CAST(id AS VARCHAR) AS id_text
  FROM decoded WHERE id IS NOT NULL
), cells AS (
  SELECT row_key, 'title' AS qualifier, title AS value, msg_time, topic_partition, msg_offset FROM fields
  UNION ALL SELECT row_key, 'user', "user", msg_time, topic_partition, msg_offset FROM fields
  UNION ALL SELECT row_key, 'bot', bot, msg_time, topic_partition, msg_offset FROM fields
  UNION ALL SELECT row_key, 'timestamp', "timestamp", msg_time, topic_partition, msg_offset FROM fields
  UNION ALL SELECT row_key, 'id', id_text, msg_time, topic_partition, msg_offset FROM fields
)
SELECT row_key, 'cf' AS family, qualifier,
       arg_max(value, (msg_time, topic_partition, msg_offset)) AS value
FROM cells WHERE value IS NOT NULL GROUP BY row_key, qualifier
"""


# DuckDB statement over ``feed_capture``: blocks end at a blank line, the last
# (unterminated) block is dropped, comments are skipped, and an event counts
# when its type is message or absent and it has data lines.
_FEED_BLOCKS_SQL = """
WITH blocks AS (
  SELECT capture_id, string_split(body, chr(10) || chr(10)) AS b FROM feed_capture
), ended AS (
  SELECT capture_id, unnest(b[1:len(b) - 1]) AS block, generate_subscripts(b[1:len(b) - 1], 1) AS block_no
  FROM blocks
), fields AS (
  SELECT capture_id, block_no,
         list_filter(string_split(block, chr(10)), lambda l: NOT starts_with(l, ':')) AS lines
  FROM ended
), events AS (
  SELECT capture_id, block_no, lines,
         list_transform(list_filter(lines, lambda l: starts_with(l, 'event:')),
                        lambda l: regexp_replace(l, '^event: ?', '')) AS types,
         list_transform(list_filter(lines, lambda l: starts_with(l, 'data:')),
                        lambda l: regexp_replace(l, '^data: ?', '')) AS data
  FROM fields
"""

FEED_EVENTS_SQL = _FEED_BLOCKS_SQL + """
), counted AS (
  SELECT capture_id, block_no, array_to_string(data, chr(10)) AS payload FROM events
  WHERE len(data) > 0 AND (len(types) = 0 OR types[-1] = 'message')
)
SELECT capture_id, row_number() OVER (PARTITION BY capture_id ORDER BY block_no)::INTEGER AS event_no, payload
FROM counted
"""

FEED_MINUTE_METRICS_SQL = _FEED_BLOCKS_SQL + """
), named AS (
  SELECT capture_id, block_no, array_to_string(data, chr(10)) AS value,
         list_transform(list_filter(lines, lambda l: starts_with(l, 'id:')), lambda l: regexp_replace(l, '^id: ?', ''))[-1] AS event_id
  FROM events
  WHERE len(data) > 0 AND (len(types) = 0 OR types[-1] = 'message')
), msgs AS (
  SELECT DISTINCT ON (event_id, value, CASE WHEN event_id IS NULL THEN (capture_id, block_no) END)
         0 AS topic_partition, 0 AS msg_offset, NULL::TIMESTAMP AS msg_time, value
  FROM named
""" + _DECODE_MESSAGES + f"""
SELECT {_MINUTE} AS window_start, {_MINUTE_END} AS window_end, count(*)::BIGINT AS n,
       sum(CASE WHEN bot THEN 1 END)::BIGINT AS bots, sum(CASE WHEN NOT bot THEN 1 END)::BIGINT AS non_bots
FROM timed GROUP BY ALL
"""
