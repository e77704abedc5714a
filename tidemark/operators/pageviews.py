"""Questions over typed page-view records ``(line_id, hour, project, title, requests, size)``.

Whole-log extremes and means are scalar subqueries: Spark runs the one-row
aggregate once and filters the log against its value, so no row of the log
moves between tasks.  Per-key totals use partial (map-side) aggregation,
which keeps a project or term that holds a large share of the log from
landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_title, title_terms

RECORD = ["line_id", "project", "title", "requests", "size"]
HOUR_MICROS = 3_600_000_000


def first_records(log: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` records in ingest order (a distributed top-n, not a sort)."""
    return log.orderBy("line_id").limit(n).select(*RECORD)


def page_size_stats(log: DataFrame) -> DataFrame:
    """Smallest, largest and mean size in one pass."""
    return log.agg(F.min("size").alias("min_size"), F.max("size").alias("max_size"),
                   F.avg("size").alias("mean_size"))


def largest_pages(log: DataFrame) -> DataFrame:
    """Every record tied for the largest size."""
    top = log.agg(F.max("size")).scalar()
    return log.where(F.col("size") == top).select(*RECORD)


def largest_most_popular(log: DataFrame) -> DataFrame:
    """Among the largest pages, every record tied for the most requests."""
    best = log.agg(F.max(F.struct("size", "requests"))).scalar()
    return log.where(F.struct("size", "requests") == best).select(*RECORD)


def top_record(log: DataFrame) -> DataFrame:
    """The single record with the largest size, then most requests, then lowest line id."""
    return (log.orderBy(F.desc("size"), F.desc("requests"), F.asc("line_id"))
            .limit(1).select(*RECORD))


def longest_titles(log: DataFrame) -> DataFrame:
    """Every record tied for the longest title, counted in code points."""
    with_len = log.withColumn("title_length", F.length("title"))
    top = with_len.agg(F.max("title_length")).scalar()
    return (with_len.where(F.col("title_length") == top)
            .select("line_id", "project", "title", "title_length", "requests", "size"))


def above_average_size(log: DataFrame) -> DataFrame:
    """Records whose size is strictly above the mean size."""
    mean = log.agg(F.avg("size")).scalar()
    return log.where(F.col("size") > mean).select(*RECORD)


def views_per_project(log: DataFrame) -> DataFrame:
    """Total requests and number of records per project."""
    return log.groupBy("project").agg(F.sum("requests").alias("views"),
                                      F.count(F.lit(1)).alias("lines"))


def top_projects(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed projects, ranked by views then project name."""
    totals = log.groupBy("project").agg(F.sum("requests").alias("views"))
    best = totals.orderBy(F.desc("views"), F.asc("project")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("views"), F.asc("project")))
    return best.select(rank.alias("rank"), "project", "views")


def title_prefix_counts(log: DataFrame, prefix: str = "The", home: str = "en") -> DataFrame:
    """Records whose title starts with ``prefix``, and how many of them lie outside ``home``."""
    has_prefix = F.col("title").startswith(prefix)
    return log.agg(
        F.count_if(has_prefix).alias("n_prefix"),
        F.count_if(has_prefix & (F.col("project") != home)).alias("n_outside"),
    )


def single_view_percentage(log: DataFrame) -> DataFrame:
    """Percentage (0 to 100) of records with exactly one request; null for an empty log."""
    ones = F.count_if(F.col("requests") == 1)
    return log.agg(F.try_divide(ones * F.lit(100.0), F.count(F.lit(1))).alias("pct"))


def title_terms_exploded(log: DataFrame) -> DataFrame:
    """One row per term occurrence in a title."""
    return log.select(F.explode(title_terms(F.col("title"))).alias("term"))


def title_term_counts(log: DataFrame) -> DataFrame:
    """Occurrences of every title term."""
    return title_terms_exploded(log).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_terms_per_project(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent title terms of every project (ties by term), ranked.

    Term counts are partial aggregates; the per-project rank filter is
    applied within each task before the shuffle, so a project with a huge
    vocabulary sends at most ``k`` terms per task.
    """
    counts = (log.select("project", F.explode(title_terms(F.col("title"))).alias("term"))
              .groupBy("project", "term").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("project").orderBy(F.desc("n"), F.asc("term")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("project", "rank", "term", "n")


def unique_term_count(log: DataFrame) -> DataFrame:
    """Number of distinct title terms."""
    return title_terms_exploded(log).agg(F.count_distinct("term").alias("n_terms"))


def most_frequent_term(log: DataFrame) -> DataFrame:
    """The most frequent term and its count; ties go to the smallest term."""
    return title_term_counts(log).orderBy(F.desc("n"), F.asc("term")).limit(1)


def normalized_titles(log: DataFrame) -> DataFrame:
    """Each record with its title lower-cased and non-alphanumerics replaced by underscores."""
    return log.select("line_id", "project", "title",
                      normalize_title(F.col("title")).alias("norm_title"))


def pageviews_per_hour(log: DataFrame) -> DataFrame:
    """Requests, records and bytes per hour and project."""
    return log.groupBy("hour", "project").agg(
        F.sum("requests").alias("views"), F.count(F.lit(1)).alias("lines"),
        F.sum("size").alias("bytes"))


def rising_articles(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` articles of every hour whose views rose most over the hour before.

    An hour without a record an hour earlier has nothing to rise from and is
    left out.  Each task passes on only its best ``k`` articles of an hour.
    """
    views = log.groupBy("project", "title", "hour").agg(F.sum("requests").alias("views"))
    earlier = Window.partitionBy("project", "title").orderBy(F.unix_micros("hour")).rangeBetween(-HOUR_MICROS, -HOUR_MICROS)
    rise = (views.withColumn("views_before", F.coalesce(F.sum("views").over(earlier), F.lit(0)))
            .withColumn("rise", F.col("views") - F.col("views_before")).where("rise > 0"))
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "project", "title")
    best = rise.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    followed = log.select((F.col("hour") + F.expr("interval 1 hour")).alias("hour")).distinct()
    return best.join(followed, "hour", "left_semi").select("hour", "rank", "project", "title", "views", "views_before", "rise")
