import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import percent_decoded
from tidemark.operators import graph as gr
from tidemark.plans import corpus, edits, graph, reports
from tidemark.sources.pageview import read_raw_log, valid_pageviews
from tidemark.streaming import edits as metrics

from .oracle import assert_same_rows

CASES = [
    (graph.age_group_follows, graph.AGE_GROUP_FOLLOWS_SQL),
    (graph.follow_suggestions, graph.FOLLOW_SUGGESTIONS_SQL),
    (reports.department_headcount, reports.DEPARTMENT_HEADCOUNT_SQL),
    (corpus.corpus_index, corpus.CORPUS_INDEX_SQL),
    (edits.edit_sessions, edits.EDIT_SESSIONS_SQL),
    (edits.editor_retention, edits.EDITOR_RETENTION_SQL),
    (edits.trending_articles, edits.TRENDING_ARTICLES_SQL),
    (edits.edit_metric_topics, edits.EDIT_METRIC_TOPICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_percent_escapes(spark):
    cases = {"A%20B+C": "A B+C", "caf%C3%A9": "café", "%EF%BF%BD": "�", "100%": "100%", "%zz": "%zz", "%FF%20": "%FF%20",
             "%C3": "%C3", "": "", "é%41": "éA"}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, want string")
    assert rows.where(~percent_decoded(F.col("text")).eqNullSafe(F.col("want"))).collect() == []


def test_articles_meet_under_one_title(spark):
    log = spark.createDataFrame([("Blue_Bay", 3), ("Blue%20Bay", 4), ("blue_bay", 1)], "title string, requests long")
    changes = spark.createDataFrame([("Blue Bay",), ("Red%20Bay",), (None,)], "title string")
    got = sorted(map(tuple, reports.views_and_edits(log, changes).collect()))
    assert got == [("Blue Bay", 7, 1), ("Red%20Bay", 0, 1), ("blue bay", 1, 0)]


def test_hourly_report(spark):
    nine, ten = dt.datetime(2026, 3, 1, 9), dt.datetime(2026, 3, 1, 10)
    log = spark.createDataFrame([(nine, "en", "The_Cat", 1, 10), (nine, "de", "Theory_cat", 5, 40), (nine, "fr", "Chat", 4, 10), (ten, "en", "-", 1, 7)],
                                "hour timestamp, project string, title string, requests long, size long")
    first, second = map(tuple, reports.hourly_report(log).orderBy("hour").collect())
    assert first == (nine, 3, 10, 40, 20.0, 1, 10, "de", 5, 2, 1, 100 / 3, 4, "cat", 2)
    assert second == (ten, 1, 7, 7, 7.0, 0, 1, "en", 1, 0, 0, 100.0, 0, None, None)


def test_a_pause_of_half_an_hour_starts_a_session(spark):
    at = dt.datetime(2026, 3, 2, 8, 50)
    rows = [(at + dt.timedelta(minutes=m), "ana", title) for m, title in [(0, "A"), (29, "B"), (58, "A"), (88, None), (117, None)]]
    changes = spark.createDataFrame([*rows, (at, None, "A"), (None, "ana", "A")], "event_time timestamp, user string, title string")
    got = [tuple(r)[1:] for r in metrics.edit_sessions(changes).orderBy("session_start").collect()]
    assert got == [(rows[0][0], rows[2][0], 3, 2), (rows[3][0], rows[4][0], 2, 0)]


def test_influence_solves_the_random_walk(spark):
    links = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 5), (4, 4)]     # 5 has no outgoing edge, 6 no edge
    vertices = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    scores = gr.influence(gr.Graph(vertices, spark.createDataFrame(links, "src long, dst long")))
    walk = np.zeros((6, 6))
    for src, dst in links:
        walk[dst - 1, src - 1] += 1 / sum(s == src for s, _ in links)
    walk[:, walk.sum(axis=0) == 0] = 1 / 6
    want = np.linalg.solve(np.eye(6) - 0.85 * walk, np.full(6, 0.15 / 6))
    got = np.array([r.score for r in scores.orderBy("id").collect()])
    assert np.all(np.abs(got / want - 1) < 1e-3) and abs(got.sum() - 1) < 1e-9


def test_influence_of_an_empty_graph(spark):
    empty = spark.createDataFrame([], "id long")
    assert gr.influence(gr.Graph(empty, spark.createDataFrame([], "src long, dst long"))).count() == 0


def test_index_with_other_words(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a.txt", 1, "x-y"), (2, "a.txt", 2, "y-y"), (3, "b.txt", 1, "y")],
                                  "line_id long, doc_path string, line_no int, value string")
    lines.write.parquet(str(tmp_path / "corpus_lines.parquet"))
    got = corpus.corpus_index(spark, str(tmp_path), lambda line: line.split("-"))
    assert sorted(map(tuple, got.collect())) == [("x", "a.txt", 1, 1, 1), ("y", "a.txt", 3, 1, 2), ("y", "b.txt", 1, 1, 2)]


def test_raw_log_files_end_lines_in_three_ways(spark, tmp_path):
    folder = tmp_path / "hour=20260302-050000"
    folder.mkdir()
    (folder / "log.txt").write_bytes("en Å 1 2\r\nen B 3 4\ren C x 5\nde D 6 7".encode())
    got = sorted(map(tuple, valid_pageviews(read_raw_log(spark, str(tmp_path))).collect()))
    hour = dt.datetime(2026, 3, 2, 5)
    assert got == [(hour, "de", "D", 6, 7), (hour, "en", "B", 3, 4), (hour, "en", "Å", 1, 2)]
