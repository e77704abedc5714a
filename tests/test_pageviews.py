import pytest

from tidemark.operators import pageviews as pv
from tidemark.plans import pageviews as jobs
from tidemark.sources.pageview import parse_pageview_lines, valid_pageviews

from .oracle import assert_same_rows

CASES = [
    (jobs.parse_pageview_log, jobs.PARSED_PAGEVIEWS_SQL),
    (jobs.pageview_record_count, jobs.RECORD_AND_REJECT_COUNTS_SQL),
    (jobs.pageview_first_rows, jobs.FIRST_FIFTEEN_RECORDS_SQL),
    (jobs.page_size_stats, jobs.PAGE_SIZE_STATS_SQL),
    (jobs.largest_pages, jobs.LARGEST_PAGES_SQL),
    (jobs.largest_most_popular, jobs.LARGEST_MOST_POPULAR_SQL),
    (jobs.top_page_by_size_requests, jobs.TOP_RECORD_BY_SIZE_REQUESTS_SQL),
    (jobs.longest_titles, jobs.LONGEST_TITLES_SQL),
    (jobs.above_average_size, jobs.ABOVE_AVERAGE_SIZE_SQL),
    (jobs.views_per_project, jobs.VIEWS_PER_PROJECT_SQL),
    (jobs.top_projects, jobs.TOP_TEN_PROJECTS_SQL),
    (jobs.title_prefix_counts, jobs.TITLE_PREFIX_COUNTS_SQL),
    (jobs.single_view_percentage, jobs.SINGLE_VIEW_PERCENTAGE_SQL),
    (jobs.title_term_counts, jobs.TITLE_TERM_COUNTS_SQL),
    (jobs.unique_term_count, jobs.UNIQUE_TERM_COUNT_SQL),
    (jobs.top_terms_per_project, jobs.TOP_TERMS_PER_PROJECT_SQL),
    (jobs.most_frequent_term, jobs.MOST_FREQUENT_TERM_SQL),
    (jobs.normalized_titles, jobs.NORMALIZED_TITLES_SQL),
    (jobs.pageviews_per_hour, jobs.PAGEVIEWS_PER_HOUR_SQL),
    (jobs.rising_articles, jobs.RISING_ARTICLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def test_parser_rules(spark):
    # Made-up log lines for the test, several broken on purpose.
    lines = _lines(spark, [
        "en The_Cat 9 1000", "en.m Theory_of_cat 10 1000", "de the_(Cat) 1 900", "de Hund 1 100",
        "", "de Hund 1", "de Hund - 5", "de  Hund 1 5", "de Hund 1 5\t", "de Hund 1 12x",
        "de Hund +1 -5 extra", "de Hund 1 99999999999999999999", "de Hund 1 9223372036854775807",
    ])
    parsed = {r.line_id: r for r in parse_pageview_lines(lines).collect()}
    valid = sorted(k for k, r in parsed.items() if r.reason is None)
    assert valid == [1, 2, 3, 4, 11, 13]
    assert parsed[11].requests == 1 and parsed[11].size == -5
    assert parsed[13].size == 9223372036854775807
    assert parsed[5].reason == "empty line"


def test_log_questions_on_a_small_log(spark):
    log = valid_pageviews(_lines(spark, [
        "en The_Cat 9 1000", "en.m Theory_of_cat 10 1000", "de the_(Cat) 1 900", "de Hund 1 100"]))
    stats = pv.page_size_stats(log).first()
    assert (stats.min_size, stats.max_size, stats.mean_size) == (100, 1000, 750.0)
    assert sorted(r.line_id for r in pv.largest_pages(log).collect()) == [1, 2]
    assert [r.line_id for r in pv.largest_most_popular(log).collect()] == [2]
    assert [r.line_id for r in pv.longest_titles(log).collect()] == [2]
    assert sorted(r.line_id for r in pv.above_average_size(log).collect()) == [1, 2, 3]
    assert [(r.project, r.views) for r in pv.top_projects(log).collect()] == [("en.m", 10), ("en", 9), ("de", 2)]
    counts = pv.title_prefix_counts(log).first()
    assert (counts.n_prefix, counts.n_outside) == (2, 1)
    assert pv.single_view_percentage(log).first().pct == 50.0
    terms = {r.term: r.n for r in pv.title_term_counts(log).collect()}
    assert terms == {"cat": 3, "the": 2, "theory": 1, "of": 1, "hund": 1}
    assert pv.unique_term_count(log).first().n_terms == 5
    assert tuple(pv.most_frequent_term(log).first()) == ("cat", 3)
    norm = {r.line_id: r.norm_title for r in pv.normalized_titles(log).collect()}
    assert norm[3] == "the__cat_"


def test_empty_log(spark):
    log = valid_pageviews(_lines(spark, ["bad", ""]))
    assert pv.single_view_percentage(log).first().pct is None
    assert pv.most_frequent_term(log).count() == 0
    assert tuple(pv.page_size_stats(log).first()) == (None, None, None)


def test_top_projects_plan_is_a_distributed_top_n(spark, sf001, capsys):
    jobs.top_projects(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_fail_mode_names_the_line(spark):
    good = _lines(spark, ["en A 1 2", "de B 3 4"])
    assert valid_pageviews(good, on_error="fail").count() == 2
    bad = _lines(spark, ["en A 1 2", "de B x 4"])
    with pytest.raises(Exception, match="invalid page-view line 2"):
        valid_pageviews(bad, on_error="fail").collect()


def test_parsed_log_quarantine_and_counts(spark, odd, scratch):
    from tidemark.sources.pageview import read_parsed_log
    from tidemark.tables import read_table
    typed = jobs.parse_pageview_log(spark, odd, output=f"{scratch}/log")
    _, quarantine, counts = read_parsed_log(spark, f"{scratch}/log")
    by_status = {r.status: r.lines for r in counts.collect()}
    assert by_status["valid"] == typed.count()
    assert by_status["valid"] + by_status["rejected"] == read_table(spark, odd, "pageview_lines").count()
    assert quarantine.where("reason is null or line_id is null").count() == 0


def test_top_terms_rank_filter_runs_before_the_shuffle(spark, sf001, capsys):
    jobs.top_terms_per_project(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("WindowGroupLimit") >= 2
