"""Plan checks: built-in expressions only (no Python stages) outside the user-function jobs, and narrow scans."""

import contextlib
import io
import re

import pytest

from tidemark.plans import cells, corpus, departments, edits, graph, keyed, pageviews, people
from tidemark.streaming import edits as metrics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    pageviews.pageview_record_count, pageviews.pageview_first_rows, pageviews.page_size_stats,
    pageviews.largest_pages, pageviews.largest_most_popular, pageviews.top_page_by_size_requests,
    pageviews.longest_titles, pageviews.above_average_size, pageviews.views_per_project, pageviews.top_projects,
    pageviews.title_prefix_counts, pageviews.single_view_percentage, pageviews.title_term_counts,
    pageviews.unique_term_count, pageviews.most_frequent_term, pageviews.normalized_titles,
    pageviews.pageviews_per_hour,
    people.people_teams_inner, people.people_teams_full, people.people_with_team, people.people_without_team,
    people.people_summary, people.people_by_name, people.people_moving_average, people.conform_people,
    people.people_derived_columns,
    departments.department_employees, departments.last_names_per_first_name, departments.salary_stats,
    departments.department_rosters,
    graph.build_graph, graph.follow_triplets, graph.member_degrees, graph.balanced_members,
    graph.oldest_follower, graph.distinct_follow_counts, graph.likes_received,
    cells.sales_cell_pivot, cells.sum_by_key_prefix, corpus.tokenize_lines, corpus.word_count_table,
    edits.edit_log, edits.edits_per_period, edits.articles_changed_per_period, edits.bot_share_per_hour,
    edits.edits_per_wiki, edits.top_editors, keyed.final_smoothed_state,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_stages(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_cell_scans_push_family_filter(spark, sf0001):
    plan = _plan(cells.sum_by_key_prefix(spark, sf0001))
    assert "EqualTo(family,cf)" in plan and "EqualTo(qualifier,sales)" in plan


def test_page_view_questions_read_only_the_line(spark, sf0001):
    plan = _plan(pageviews.views_per_project(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan


def test_graph_triplets_read_only_needed_member_columns(spark, sf0001):
    plan = _plan(graph.likes_received(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,name:string>" in plan


def test_smoothing_folds_runs_not_whole_keys(spark, sf0001):
    plan = _plan(keyed.final_smoothed_state(spark, sf0001))
    assert re.search(r"windowspecdefinition\(key#\d+, run#\d+L?, _place#\d+L? ASC", plan)


def test_whole_log_extremes_are_subqueries_not_joins(spark, sf0001):
    plan = _plan(pageviews.largest_pages(spark, sf0001))
    assert "Subquery" in plan and "Join" not in plan


def test_edits_with_an_event_time_are_decoded_once(spark):
    messages = spark.range(3).selectExpr("0 AS topic_partition", "id AS msg_offset", "current_timestamp() AS msg_time", "string(id) AS value")
    plan = _plan(metrics.timed(metrics.decode_payloads(messages)).select("msg_offset", "event_time"))
    assert plan.count("parseJson") == 1
