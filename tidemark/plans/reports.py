"""Reports that bring several questions or tables together in one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import percent_decoded, title_terms
from tidemark.operators.relational import join_large, join_with_small
from tidemark.plans.edits import decoded_edits
from tidemark.sources.pageview import valid_pageviews
from tidemark.tables import read_table


def _most(name: str, amount: str) -> Column:
    """The ``name`` and ``amount`` of the row with the largest amount; ties go to the first name."""
    return F.min_by(F.struct(name, amount), F.struct(-F.col(amount), name))


def hourly_report(log: DataFrame) -> DataFrame:
    """The questions about a page-view log, answered for each hour of typed records."""
    starts_the = F.col("title").startswith("The")
    records = F.count(F.lit(1))
    hours = log.groupBy("hour").agg(
        records.alias("records"), F.min("size").alias("min_size"), F.max("size").alias("max_size"), F.avg("size").alias("mean_size"),
        F.sum("requests").alias("views"), F.count_if(starts_the).alias("the_titles"),
        F.count_if(starts_the & (F.col("project") != "en")).alias("the_outside_en"),
        (F.count_if(F.col("requests") == 1) * 100.0 / records).alias("single_view_pct"))
    means = hours.select(F.col("hour").alias("_hour"), "mean_size")
    above = (join_with_small(log.select("hour", "size"), means, F.col("hour").eqNullSafe(F.col("_hour")))
             .groupBy("hour").agg(F.count_if(F.col("size") > F.col("mean_size")).alias("above_mean")))
    projects = log.groupBy("hour", "project").agg(F.sum("requests").alias("top_views"))
    projects = projects.groupBy("hour").agg(_most("project", "top_views").alias("_top"))
    terms = log.select("hour", F.explode(title_terms(F.col("title"))).alias("term")).groupBy("hour", "term").agg(records.alias("top_term_n"))
    terms = terms.groupBy("hour").agg(records.alias("unique_terms"), _most("term", "top_term_n").alias("_term"))
    for part in (above, projects, terms):
        part = part.withColumnRenamed("hour", "_hour")
        hours = hours.join(part, F.col("hour").eqNullSafe(F.col("_hour")), "left").drop("_hour")
    return hours.select(
        "hour", "records", "min_size", "max_size", "mean_size", "above_mean", "views", F.col("_top.project").alias("top_project"), "_top.top_views",
        "the_titles", "the_outside_en", "single_view_pct", F.coalesce("unique_terms", F.lit(0)).alias("unique_terms"),
        F.col("_term.term").alias("top_term"), "_term.top_term_n")


def hourly_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour of the page-view log with sizes, views, top project and title terms."""
    return hourly_report(valid_pageviews(read_table(spark, folder, "pageview_lines")))


def views_and_edits(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Page views and edits of every article of either input, 0 where one lacks it.

    Log titles are percent-decoded and underscores are spaces in both.  Both
    sides are summed per title before the join, so no title is frequent in it.
    """
    def article(title: Column) -> Column:
        return F.replace(title, F.lit("_"), F.lit(" ")).alias("title")

    views = log.groupBy(article(percent_decoded(F.col("title")))).agg(F.sum("requests").alias("views"))
    changes = edits.where(F.col("title").isNotNull()).groupBy(article(F.col("title"))).agg(F.count(F.lit(1)).alias("edits"))
    return join_large(views, changes, "title", "full").fillna(0, ["views", "edits"]).select("title", "views", "edits")


def article_views_and_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Every article with its page views beside its edits."""
    return views_and_edits(valid_pageviews(read_table(spark, folder, "pageview_lines")), decoded_edits(spark, folder))


def department_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Teams, person records and distinct people of every department; a null department is one of its own."""
    teams = read_table(spark, folder, "teams").select(F.col("id").alias("team"), "department")
    people = read_table(spark, folder, "people").select("id", "group_id")
    heads = join_with_small(people, teams, F.col("group_id") == F.col("team")).groupBy(F.col("department").alias("_department")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("persons"))
    return (teams.groupBy("department").agg(F.count(F.lit(1)).alias("teams"))
            .join(heads, F.col("department").eqNullSafe(F.col("_department")), "left").drop("_department")
            .fillna(0, ["records", "persons"]))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT t.department, count(DISTINCT t.id)::BIGINT AS teams, count(p.seq)::BIGINT AS records, count(DISTINCT p.id)::BIGINT AS persons
FROM teams t LEFT JOIN people p ON p.group_id = t.id GROUP BY t.department
"""
