"""Edit analytics: windowed metrics over decoded recent-change events.

Every metric is a function of a DataFrame of decoded edits (batch or
streaming) with ``event_time``, ``user``, ``bot``, ``id``, ``title``, ``wiki`` and ``type``.
Windows are tumbling, epoch-aligned and half-open; empty windows give no
row.  A stream of edits is prepared in two hops: :func:`decoded_edit_table`
decodes the topic once and removes redelivered copies, and :func:`metric_input` puts the one-minute
event-time watermark on the landed table for the metrics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidemark.functions.edits import decode_edit
from tidemark.sources.topics import MESSAGE_KEY, distinct_messages

WATERMARK = "1 minute"

# Calendar grains of the edit time series; weeks start on Monday 00:00 UTC.
GRAINS = ["minute", "hour", "day", "week", "month", "year"]

_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Messages with their decoded edit fields (copies are not removed here).

    A generator gives the fields: a filter on one of them is not moved below it,
    where it would decode every payload a second time.
    """
    return messages.select("topic_partition", "msg_offset", "msg_time", "value", F.inline(F.array(decode_edit(F.col("value")))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Batch: one decoded row per distinct message."""
    return distinct_messages(decode_payloads(messages))


# Declared schema of the landed edit table, for streaming reads of it.
EDIT_TABLE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("msg_offset", LongType()),
    StructField("msg_time", TimestampType()), StructField("title", StringType()),
    StructField("user", StringType()), StructField("bot", BooleanType()),
    StructField("event_time", TimestampType()), StructField("id", LongType()),
    StructField("log_action_comment", StringType()), StructField("wiki", StringType()),
    StructField("type", StringType()),
    StructField("malformed", BooleanType()), StructField("raw", StringType()),
])

EDIT_TABLE_COLUMNS = ["topic_partition", "msg_offset", "msg_time", "title", "user", "bot", "event_time",
                      "id", "log_action_comment", "wiki", "type", "malformed", "raw"]


def decoded_edit_table(messages: DataFrame) -> DataFrame:
    """First hop: one decoded row per distinct message; ``raw`` keeps the text of malformed ones.

    Copies are removed after decoding, so the payloads themselves, but for
    malformed ones, are never shuffled.
    """
    decoded = decode_payloads(messages).withColumn("raw", F.when(F.col("malformed"), F.col("value")))
    return distinct_messages(decoded.select(*EDIT_TABLE_COLUMNS))


def metric_input(edits: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Second hop: edits with a readable event time, behind the event-time watermark when streaming.

    The decoded table holds each message once, so the metrics need no
    de-duplication and their state is only their windows.
    """
    kept = timed(edits)
    return kept.withWatermark("event_time", watermark) if kept.isStreaming else kept


def late_dropping_edits(messages: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Edits straight from the topic for update-mode metrics that drop late events.

    The event-time watermark comes first and copies are removed within it,
    so an event for a window the watermark has closed is dropped and both
    states stay bounded.
    """
    edits = timed(decode_payloads(messages))
    return edits.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def timed(edits: DataFrame) -> DataFrame:
    """Edits with a readable event time."""
    return edits.where(F.col("event_time").isNotNull())


def _windowed(edits: DataFrame, duration: str, *keys: str, slide: str | None = None):
    w = F.window("event_time", duration, slide)
    return timed(edits).groupBy(w.alias("w"), *keys)


def _bounds(*cols: str) -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *cols]


def edits_per_user(edits: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Edits per window, user and bot flag; null users and flags are groups of their own."""
    counts = _windowed(edits, duration, "user", "bot").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*_bounds("user", "bot", "n"))


def edits_per_window(edits: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Edit events per window (events, not distinct articles)."""
    counts = _windowed(edits, duration).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*_bounds("n"))


def _bot_sums(zero_fill: bool) -> list[Column]:
    bots = F.sum(F.when(F.col("bot"), F.lit(1)))
    humans = F.sum(F.when(~F.col("bot"), F.lit(1)))
    if zero_fill:
        bots, humans = F.coalesce(bots, F.lit(0)), F.coalesce(humans, F.lit(0))
    return [bots.cast("long").alias("bots"), humans.cast("long").alias("non_bots")]


def bot_counts(edits: DataFrame, duration: str = "1 minute", zero_fill: bool = False) -> DataFrame:
    """Bot and non-bot edits per window; an unflagged edit counts in neither.

    Without ``zero_fill`` a class with no edit in the window is null, not 0.
    """
    counts = _windowed(edits, duration).agg(*_bot_sums(zero_fill))
    return counts.select(*_bounds("bots", "non_bots"))


def edits_and_bots(edits: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Edits, bot edits and non-bot edits per window; a class without an edit is null."""
    counts = _windowed(edits, duration).agg(F.count(F.lit(1)).alias("n"), *_bot_sums(zero_fill=False))
    return counts.select(*_bounds("n", "bots", "non_bots"))


def share(bots: Column, non_bots: Column) -> Column:
    """bots / (bots + non_bots); null when either is null or the sum is 0."""
    return F.try_divide(bots.cast("double"), bots + non_bots)


def bot_share(edits: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Bot and non-bot counts per window with the bot share of flagged edits."""
    counts = bot_counts(edits, duration)
    return counts.withColumn("share", share(F.col("bots"), F.col("non_bots")))


def merge_counts(counts: DataFrame) -> DataFrame:
    """One row of all rows that a window metric gave for the same window and group, from different edits."""
    sums = [name for name in counts.columns if name in ("n", "bots", "non_bots")]
    keys = [name for name in counts.columns if name not in (*sums, "share")]
    merged = counts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    if "share" in counts.columns:
        merged = merged.withColumn("share", share(F.col("bots"), F.col("non_bots")))
    return merged.select(*counts.columns)


def edits_per_id(edits: DataFrame, duration: str = "10 minutes") -> DataFrame:
    """Messages per window and edit id; a null id is a group of its own."""
    counts = _windowed(edits, duration, "id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*_bounds("id", "n"))


def rollup_windows(window_counts: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Second aggregation: sum window counts ``(window_start, n)`` into longer tumbling windows."""
    w = F.window("window_start", duration)
    rolled = window_counts.groupBy(w.alias("w")).agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("minutes"))
    return rolled.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "n", "minutes")


def period_start(ts: Column, grain: str) -> Column:
    """UTC start of the calendar period holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    if grain in _MICROS:
        step = F.lit(_MICROS[grain])
        return F.timestamp_micros(micros - F.pmod(micros, step))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
    if grain not in ("week", "month", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    start = F.trunc(day, grain)
    return F.timestamp_micros(F.unix_date(start).cast("long") * F.lit(_MICROS["day"]))


def edits_per_period(edits: DataFrame, grains: list[str] = GRAINS) -> DataFrame:
    """Edit counts per grain and period: edits are counted per minute once, and the minutes make up all longer periods."""
    minutes = timed(edits).groupBy(period_start(F.col("event_time"), "minute").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(F.col("minute"), g).alias("period_start")) for g in grains])
    return minutes.select("n", F.inline(periods)).groupBy("grain", "period_start").agg(F.sum("n").alias("n"))


def articles_changed_per_period(edits: DataFrame, grains: list[str] = GRAINS) -> DataFrame:
    """Distinct titles and edits per grain and period; edits without a title count nowhere.

    Edits are counted per title and minute first, and these counts are dealt out
    by title, once.  A title's periods of every grain are then made up within its
    partition, and only one row per period and partition is shuffled again.
    """
    minute = period_start(F.col("event_time"), "minute").alias("minute")
    counts = timed(edits).where(F.col("title").isNotNull()).groupBy("title", minute).agg(F.count(F.lit(1)).alias("n")).repartition("title")

    def per_grain(grain: str) -> DataFrame:
        titles = counts.groupBy("title", period_start(F.col("minute"), grain).alias("period_start")).agg(F.sum("n").alias("n"))
        changed = titles.groupBy("period_start").agg(F.count(F.lit(1)).alias("articles"), F.sum("n").alias("edits"))
        return changed.select(F.lit(grain).alias("grain"), "period_start", "articles", "edits")

    return reduce(DataFrame.unionByName, map(per_grain, grains))


def bot_share_per_hour(edits: DataFrame) -> DataFrame:
    """Per hour: all edits, bots and non-bots (0 when none), unflagged, and the bot share."""
    hours = timed(edits).groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("edits"), *_bot_sums(zero_fill=True))
    return hours.select(
        F.col("w.start").alias("hour_start"), "edits", "bots", "non_bots",
        (F.col("edits") - F.col("bots") - F.col("non_bots")).alias("unflagged"),
        share(F.col("bots"), F.col("non_bots")).alias("share"))


def edits_per_wiki(edits: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per window and wiki: edits, distinct editors and bot edits (unflagged edits are not bot edits)."""
    counts = _windowed(edits, duration, "wiki").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("user").alias("editors"),
        F.count_if(F.col("bot")).alias("bot_edits"))
    return counts.select(F.col("w.start").alias("hour_start"), "wiki", "edits", "editors", "bot_edits")


def edits_per_type(edits: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Edits per window and change type (edit, new, log, categorize); a missing type is a group of its own."""
    counts = _windowed(edits, duration, "type").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("hour_start"), "type", "n")


def top_editors(edits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most edits (ties by user name), with their bot edits."""
    per_user = edits.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(F.col("bot")).alias("bot_edits"))
    best = per_user.orderBy(F.desc("edits"), F.asc("user")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("edits"), F.asc("user")))
    return best.select(rank.alias("rank"), "user", "edits", "bot_edits")


def edits_per_article(edits: DataFrame, duration: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Edits per sliding window and title; edits without a title count nowhere."""
    titled = edits.where(F.col("title").isNotNull())
    return _windowed(titled, duration, "title", slide=slide).agg(F.count(F.lit(1)).alias("edits")).select(*_bounds("title", "edits"))


def top_articles(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most edited titles of each window, ties by title."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("edits"), "title")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", "title", "edits")


def edit_sessions(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's edits in sessions; one begins ``gap_minutes`` or more after the user's previous edit.

    Edits within one stretch of that length always share a session, so they are
    counted first and a user's history is only a row per stretch.
    """
    gap = gap_minutes * 60_000_000
    micros = F.unix_micros("event_time")
    counted = (timed(edits).where(F.col("user").isNotNull())
               .groupBy("user", (micros - F.pmod(micros, F.lit(gap))).alias("stretch"), "title")
               .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")))
    stretches = counted.groupBy("user", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = stretches.withColumn("start", F.when(F.coalesce(pause >= gap, F.lit(True)), F.col("first")))
    starts = starts.select("user", "stretch", F.last("start", ignorenulls=True).over(order).alias("session_start"))
    return counted.join(starts, ["user", "stretch"]).groupBy("user", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("edits"), F.count_distinct("title").alias("articles"))


def retention(edits: DataFrame, period: str = "1 hour") -> DataFrame:
    """How many of the users first seen in a period edit in it and in each later one.

    Messages are summed per user and period first, so the most active account
    is no more than one row a period in what follows.
    """
    active = (timed(edits).where(F.col("user").isNotNull()).groupBy("user", F.window("event_time", period).alias("period"))
              .agg(F.count(F.lit(1)).alias("edits")))
    first = F.min("period").over(Window.partitionBy("user"))
    micros = {name: F.unix_micros(name) for name in ("period.start", "period.end", "cohort.start")}
    periods = (micros["period.start"] - micros["cohort.start"]) / (micros["period.end"] - micros["period.start"])
    later = (active.withColumn("cohort", first)
             .groupBy(F.col("cohort.start").alias("cohort_start"), periods.cast("int").alias("periods_later"))
             .agg(F.count(F.lit(1)).alias("users"), F.sum("edits").alias("edits")))
    # All users of a cohort edit in its own period.
    cohort = F.max("users").over(Window.partitionBy("cohort_start"))
    return later.withColumn("cohort_users", cohort).select(
        "cohort_start", "periods_later", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("share"), "edits")


def edit_log(edits: DataFrame) -> DataFrame:
    """Title, event time and log action comment of every message."""
    return edits.select("topic_partition", "msg_offset", "title", "event_time", "log_action_comment")


def edit_table(edits: DataFrame) -> DataFrame:
    """The decoded edit table, one row per message, with the malformed flag."""
    return edits.select("topic_partition", "msg_offset", "msg_time", "title", "user", "bot",
                        "event_time", "id", "malformed")


EDIT_CELL_QUALIFIERS = ["title", "user", "bot", "timestamp", "id"]


def edit_cells(edits: DataFrame, family: str = "cf") -> DataFrame:
    """Each edit's non-null fields as text cells keyed by its id, versioned by arrival.

    The version is ``(msg_time, topic_partition, msg_offset)``, so the newest
    version of a cell is the field of the last message that carried it.
    """
    from tidemark.functions.edits import utc_text

    fields = edits.where(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("row_key"),
        F.struct("msg_time", "topic_partition", "msg_offset").alias("version"),
        F.col("title").alias("title"), F.col("user").alias("user"),
        F.when(F.col("bot"), F.lit("true")).when(~F.col("bot"), F.lit("false")).alias("bot"),
        utc_text(F.col("event_time")).alias("timestamp"),
        F.col("id").cast("string").alias("id"))
    cells = fields.unpivot(["row_key", "version"], EDIT_CELL_QUALIFIERS, "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "version", "value")


def newest_cells(cell_versions: DataFrame) -> DataFrame:
    """Store contents: the value of the newest version of every cell."""
    best = cell_versions.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("version", "value")).alias("_v"))
    return best.select("row_key", "family", "qualifier", F.col("_v.value").alias("value"))
