"""Page-view log jobs: parse the raw hourly log and answer the log questions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import pageviews as pv
from tidemark.session import run_folder
from tidemark.sources.pageview import parse_pageview_lines, read_parsed_log, valid_pageviews, write_parsed_log
from tidemark.tables import read_table


log = logging.getLogger(__name__)


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return valid_pageviews(read_table(spark, folder, "pageview_lines"))


def parse_pageview_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the raw log into a typed table and a quarantine of rejected lines; return the typed table.

    Both are written in one pass under ``output`` (a new run folder by
    default), partitioned by status; the counts per status are one small
    aggregate over it (:func:`tidemark.sources.pageview.read_parsed_log`).
    """
    output = output or run_folder(spark, "pageview-log")
    write_parsed_log(read_table(spark, folder, "pageview_lines"), output)
    typed, _, counts = read_parsed_log(spark, output)
    by_status = {row["status"]: row["lines"] for row in counts.collect()}
    log.info("page-view log %s: %d valid, %d rejected lines", output,
             by_status.get("valid", 0), by_status.get("rejected", 0))
    return typed


def pageview_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of valid and rejected raw lines."""
    parsed = parse_pageview_lines(read_table(spark, folder, "pageview_lines"))
    return parsed.agg(F.count_if(F.col("reason").isNull()).alias("n_records"),
                      F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))


def pageview_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first fifteen records in ingest order."""
    return pv.first_records(_log(spark, folder), 15)


def page_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest, largest and mean page size."""
    return pv.page_size_stats(_log(spark, folder))


def largest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record tied for the largest page size."""
    return pv.largest_pages(_log(spark, folder))


def largest_most_popular(spark: SparkSession, folder: str) -> DataFrame:
    """Among the largest pages, every record tied for the most requests."""
    return pv.largest_most_popular(_log(spark, folder))


def top_page_by_size_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The one record with the largest size, then most requests, then lowest line id."""
    return pv.top_record(_log(spark, folder))


def longest_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every record tied for the longest title, in code points."""
    return pv.longest_titles(_log(spark, folder))


def above_average_size(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose size is above the mean size."""
    return pv.above_average_size(_log(spark, folder))


def views_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and records per project."""
    return pv.views_per_project(_log(spark, folder))


def top_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed projects: raw lines, parsed, summed per project, ranked."""
    return pv.top_projects(_log(spark, folder), 10)


def title_prefix_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose title starts with The, and how many of them lie outside en."""
    return pv.title_prefix_counts(_log(spark, folder), "The", "en")


def single_view_percentage(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of records with exactly one request."""
    return pv.single_view_percentage(_log(spark, folder))


def title_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every title term."""
    return pv.title_term_counts(_log(spark, folder))


def top_terms_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent title terms of every project."""
    return pv.top_terms_per_project(_log(spark, folder), 5)


def unique_term_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct title terms."""
    return pv.unique_term_count(_log(spark, folder))


def most_frequent_term(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent title term and its count."""
    return pv.most_frequent_term(_log(spark, folder))


def normalized_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its normalised title."""
    return pv.normalized_titles(_log(spark, folder))


def pageviews_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, records and bytes per hour and project, for time-series charts."""
    return pv.pageviews_per_hour(_log(spark, folder))


def rising_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten articles of every hour whose page views rose most over the hour before."""
    return pv.rising_articles(_log(spark, folder))


# DuckDB statements over the raw ``pageview_lines`` table.  ``VALID_PAGEVIEWS``
# is the shared parse: split at single spaces, at least four fields, third and
# fourth fields sign-and-digits within 64 bits.
VALID_PAGEVIEWS_SQL = """
WITH parts AS (
  SELECT line_id, timezone('UTC', hour) AS hour, string_split(line, ' ') AS f
  FROM pageview_lines
), pageviews AS (
  SELECT line_id, hour, f[1] AS project, f[2] AS title,
         TRY_CAST(f[3] AS BIGINT) AS requests, TRY_CAST(f[4] AS BIGINT) AS size
  FROM parts
  WHERE len(f) >= 4
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), terms AS (
  SELECT unnest(regexp_extract_all(lower(title), '[a-z0-9]+')) AS term FROM pageviews
)
"""

PARSED_PAGEVIEWS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, hour, project, title, requests, size FROM pageviews
"""

RECORD_AND_REJECT_COUNTS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT (SELECT count(*) FROM pageviews)::BIGINT AS n_records,
       ((SELECT count(*) FROM pageview_lines) - (SELECT count(*) FROM pageviews))::BIGINT AS n_rejected
"""

FIRST_FIFTEEN_RECORDS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, project, title, requests, size FROM pageviews ORDER BY line_id LIMIT 15
"""

PAGE_SIZE_STATS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT min(size) AS min_size, max(size) AS max_size, avg(size)::DOUBLE AS mean_size FROM pageviews
"""

LARGEST_PAGES_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, project, title, requests, size FROM pageviews
WHERE size = (SELECT max(size) FROM pageviews)
"""

LARGEST_MOST_POPULAR_SQL = VALID_PAGEVIEWS_SQL + """
, largest AS (SELECT * FROM pageviews WHERE size = (SELECT max(size) FROM pageviews))
SELECT line_id, project, title, requests, size FROM largest
WHERE requests = (SELECT max(requests) FROM largest)
"""

TOP_RECORD_BY_SIZE_REQUESTS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, project, title, requests, size FROM pageviews
ORDER BY size DESC, requests DESC, line_id LIMIT 1
"""

LONGEST_TITLES_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, project, title, length(title)::INTEGER AS title_length, requests, size FROM pageviews
WHERE length(title) = (SELECT max(length(title)) FROM pageviews)
"""

ABOVE_AVERAGE_SIZE_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, project, title, requests, size FROM pageviews
WHERE size > (SELECT avg(size) FROM pageviews)
"""

VIEWS_PER_PROJECT_SQL = VALID_PAGEVIEWS_SQL + """
SELECT project, sum(requests)::BIGINT AS views, count(*)::BIGINT AS lines FROM pageviews GROUP BY project
"""

TOP_TEN_PROJECTS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT row_number() OVER (ORDER BY views DESC, project)::INTEGER AS rank, project, views
FROM (SELECT project, sum(requests)::BIGINT AS views FROM pageviews GROUP BY project)
ORDER BY views DESC, project LIMIT 10
"""

TITLE_PREFIX_COUNTS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT count(*) FILTER (WHERE starts_with(title, 'The'))::BIGINT AS n_prefix,
       count(*) FILTER (WHERE starts_with(title, 'The') AND project <> 'en')::BIGINT AS n_outside
FROM pageviews
"""

SINGLE_VIEW_PERCENTAGE_SQL = VALID_PAGEVIEWS_SQL + """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE requests = 1) * 100.0)::DOUBLE / count(*) END AS pct
FROM pageviews
"""

TITLE_TERM_COUNTS_SQL = VALID_PAGEVIEWS_SQL + """
SELECT term, count(*)::BIGINT AS n FROM terms GROUP BY term
"""

TOP_TERMS_PER_PROJECT_SQL = VALID_PAGEVIEWS_SQL + """
, project_terms AS (
  SELECT project, unnest(regexp_extract_all(lower(title), '[a-z0-9]+')) AS term FROM pageviews
)
SELECT project, row_number() OVER (PARTITION BY project ORDER BY count(*) DESC, term)::INTEGER AS rank,
       term, count(*)::BIGINT AS n
FROM project_terms GROUP BY project, term
QUALIFY rank <= 5
"""

UNIQUE_TERM_COUNT_SQL = VALID_PAGEVIEWS_SQL + """
SELECT count(DISTINCT term)::BIGINT AS n_terms FROM terms
"""

MOST_FREQUENT_TERM_SQL = VALID_PAGEVIEWS_SQL + """
SELECT term, count(*)::BIGINT AS n FROM terms GROUP BY term ORDER BY n DESC, term LIMIT 1
"""

NORMALIZED_TITLES_SQL = VALID_PAGEVIEWS_SQL + """
SELECT line_id, project, title, regexp_replace(lower(title), '[^a-z0-9]', '_', 'g') AS norm_title
FROM pageviews
"""

PAGEVIEWS_PER_HOUR_SQL = VALID_PAGEVIEWS_SQL + """
SELECT hour, project, sum(requests)::BIGINT AS views, count(*)::BIGINT AS lines,
       sum(size)::BIGINT AS bytes
FROM pageviews GROUP BY hour, project
"""

RISING_ARTICLES_SQL = VALID_PAGEVIEWS_SQL + """
, summed AS (
  SELECT hour, project, title, sum(requests)::BIGINT AS views FROM pageviews GROUP BY ALL
)
SELECT n.hour, row_number() OVER (PARTITION BY n.hour ORDER BY n.views - coalesce(b.views, 0) DESC, n.project, n.title)::INTEGER AS rank,
       n.project, n.title, n.views, coalesce(b.views, 0) AS views_before, n.views - coalesce(b.views, 0) AS rise
FROM summed n LEFT JOIN summed b ON b.project = n.project AND b.title = n.title AND b.hour = n.hour - INTERVAL 1 HOUR
WHERE n.views > coalesce(b.views, 0) AND n.hour IN (SELECT hour + INTERVAL 1 HOUR FROM pageviews)
QUALIFY rank <= 10
"""
