"""Edit disputes: articles that two users keep editing in turn."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.userfn import table_function
from tidemark.plans.edits import DECODED_EDITS_SQL, decoded_edits
from tidemark.streaming.edits import timed

DISPUTE = "title string, user_1 string, user_2 string, first_time timestamp, last_time timestamp"


class Exchanges:
    """Finds successive edits of an article by users a, b and a again; one row for each, so a, b, a, b gives two."""

    def __init__(self) -> None:
        self.before: list[Row] = []

    def eval(self, edit: Row) -> Iterator[tuple]:
        if len(self.before) == 2 and self.before[0].user == edit.user != self.before[1].user:
            yield edit.title, *sorted([edit.user, self.before[1].user]), self.before[0].event_time, edit.event_time
        self.before = [*self.before[-1:], edit]


def find_disputes(edits: DataFrame, finder: type = Exchanges) -> DataFrame:
    """Pairs of users with the number and time span of what ``finder`` finds between them in an article.

    ``finder`` gets an article's edits one by one, in order of event time, and
    yields rows ``(title, user_1, user_2, first_time, last_time)``.
    """
    known = timed(edits).where("title IS NOT NULL AND user IS NOT NULL")
    # Where one user makes all edits there is no one to dispute with.
    shared = known.groupBy(F.col("title").alias("_title")).agg(F.min("user").alias("least"), F.max("user").alias("most")).where("least != most")
    rows = known.join(shared, F.col("title") == F.col("_title"), "left_semi")
    found = table_function(rows.select("title", "user", "event_time", "topic_partition", "msg_offset"), finder, DISPUTE,
                           ["title"], ["event_time", "topic_partition", "msg_offset"])
    return found.groupBy("title", "user_1", "user_2").agg(
        F.count(F.lit(1)).alias("exchanges"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def edit_disputes(spark: SparkSession, folder: str, finder: type = Exchanges) -> DataFrame:
    """Disputes over the articles of the edit topic."""
    return find_disputes(decoded_edits(spark, folder), finder)


# DuckDB statement over ``edit_stream``.
EDIT_EXCHANGES_SQL = DECODED_EDITS_SQL + """
, ordered AS (
  SELECT title, "user" AS c, event_time AS t3, lag("user") OVER article AS b, lag("user", 2) OVER article AS a,
         lag(event_time, 2) OVER article AS t1
  FROM timed WHERE title IS NOT NULL AND "user" IS NOT NULL
  WINDOW article AS (PARTITION BY title ORDER BY us, topic_partition, msg_offset)
)
SELECT title, least(b, c) AS user_1, greatest(b, c) AS user_2, count(*)::BIGINT AS exchanges, min(t1) AS first_time, max(t3) AS last_time
FROM ordered WHERE a = c AND b <> c GROUP BY ALL
"""
