"""Person and team jobs: projections, filters, joins, aggregates, SQL views, windows and user functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tidemark.operators import relational as rel
from tidemark.operators import userfn
from tidemark.tables import read_table

PERSON_COLUMNS = ["seq", "name", "age", "id", "group_id"]

# The fixed record type person rows are bound to: whole numbers as exact decimals.
PERSON_RECORD = StructType([
    StructField("name", StringType()),
    StructField("age", DecimalType(38, 0)),
    StructField("id", DecimalType(38, 0)),
])


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def _teams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "teams").select(F.col("id").alias("team_id"), "department")


def _pair(spark: SparkSession, folder: str, how: str) -> DataFrame:
    people = _people(spark, folder).select("seq", "name", "group_id")
    teams = _teams(spark, folder)
    joined = people.join(teams, people["group_id"] == teams["team_id"], how)
    return joined.select("seq", "name", "group_id", "team_id", "department")


def people_teams_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Each person with the team its group id names; both key columns kept."""
    return _pair(spark, folder, "inner")


def people_teams_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with its team, or nulls when its group names none."""
    return _pair(spark, folder, "left")


def people_teams_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every team with each of its people, or alone."""
    return _pair(spark, folder, "right")


def people_teams_full(spark: SparkSession, folder: str) -> DataFrame:
    """People and teams paired by group id, unmatched of both sides kept."""
    return _pair(spark, folder, "full")


def people_with_team(spark: SparkSession, folder: str) -> DataFrame:
    """People whose group id names a team."""
    people = _people(spark, folder)
    teams = _teams(spark, folder)
    return people.join(teams, people["group_id"] == teams["team_id"], "left_semi").select(*PERSON_COLUMNS)


def people_without_team(spark: SparkSession, folder: str) -> DataFrame:
    """People whose group id names no team or is missing."""
    people = _people(spark, folder)
    teams = _teams(spark, folder)
    return people.join(teams, people["group_id"] == teams["team_id"], "left_anti").select(*PERSON_COLUMNS)


def people_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the person table, all aggregates in one pass."""
    return _people(spark, folder).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("age").alias("n_age"),
        F.count_distinct("name").alias("distinct_names"),
        F.min_by("name", "seq").alias("first_name"),
        F.max_by("age", "seq").alias("last_age"),
        F.min("name").alias("min_name"),
        F.max("age").alias("max_age"),
        F.max("id").alias("max_id"),
        F.sum("age").alias("sum_age"),
        F.avg("age").alias("avg_age"),
        F.sum("id").alias("sum_id"),
    )


def people_under_20(spark: SparkSession, folder: str) -> DataFrame:
    """People with a known age below 20."""
    return _people(spark, folder).where(F.col("age") < 20).select(*PERSON_COLUMNS)


def people_teenagers_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Teenagers, asked in SQL over the ``people`` view."""
    _people(spark, folder).createOrReplaceTempView("people")
    return spark.sql(TEENAGERS_OVER_VIEW_SQL)


def distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct person names, compared exactly."""
    return _people(spark, folder).select("name").distinct()


def people_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Per name: rows, known ages, mean age and largest id."""
    return _people(spark, folder).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("age").alias("age_count"),
        F.avg("age").alias("avg_age"), F.max("id").alias("max_id"))


def people_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Centred three-row mean of age over the whole table in load order."""
    people = _people(spark, folder).select("seq", "name", "age")
    return rel.moving_average(people, "age", "seq", 1, 1, result="avg_age").select(
        "seq", "name", "age", "avg_age")


def conform_people(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows bound by name to (name, age, id) with exact whole-number types."""
    return rel.conform(_people(spark, folder), PERSON_RECORD)


def people_derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a teenager flag and the age in three years, rename name and id, drop the group."""
    people = _people(spark, folder)
    derived = people.withColumns({
        "teenager": rel.teenager_flag(F.col("age")),
        "age_in_3_years": F.col("age") + 3,
    })
    renamed = derived.withColumnsRenamed({"name": "username", "id": "person_id"}).drop("group_id")
    return renamed.select("seq", "username", "age", "teenager", "age_in_3_years", "person_id")


def known_age_below_40(batch: pd.DataFrame) -> pd.Series:
    """User predicate: the age is known and below 40."""
    return batch["age"].notna() & (batch["age"] < 40)


def name_age_plus_five_id(batch: pd.DataFrame) -> pd.DataFrame:
    """User map: a record becomes (seq, name, age + 5, id)."""
    return pd.DataFrame({
        "seq": batch["seq"],
        "name": batch["name"],
        "age_plus_5": (batch["age"] + 5).astype("Int64"),
        "id": batch["id"],
    })


def people_map_rows(spark: SparkSession, folder: str,
                    predicate=known_age_below_40, mapper=name_age_plus_five_id) -> DataFrame:
    """Filter with a user predicate, then map each kept record with a user function."""
    people = _people(spark, folder).select("seq", "name", "age", "id")
    kept = userfn.filter_with(people, predicate, ["age"])
    return userfn.map_rows(kept, mapper, "seq long, name string, age_plus_5 long, id long")


# Spark SQL asked over the ``people`` view.
TEENAGERS_OVER_VIEW_SQL = "SELECT seq, name, age FROM people WHERE age BETWEEN 13 AND 19"

# DuckDB statements over ``people`` and ``teams``.
_PAIR = """
SELECT p.seq, p.name, p.group_id, t.id AS team_id, t.department
FROM people p {how} JOIN teams t ON t.id = p.group_id
"""
PEOPLE_TEAMS_INNER_SQL = _PAIR.format(how="INNER")
PEOPLE_TEAMS_LEFT_SQL = _PAIR.format(how="LEFT")
PEOPLE_TEAMS_RIGHT_SQL = _PAIR.format(how="RIGHT")
PEOPLE_TEAMS_FULL_SQL = _PAIR.format(how="FULL")

PEOPLE_WITH_TEAM_SQL = """
SELECT seq, name, age, id, group_id FROM people p WHERE EXISTS (SELECT 1 FROM teams t WHERE t.id = p.group_id)
"""

PEOPLE_WITHOUT_TEAM_SQL = """
SELECT seq, name, age, id, group_id FROM people p WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.id = p.group_id)
"""

PEOPLE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(age)::BIGINT AS n_age, count(DISTINCT name)::BIGINT AS distinct_names,
       first(name ORDER BY seq) AS first_name, first(age ORDER BY seq DESC) AS last_age,
       min(name) AS min_name, max(age) AS max_age, max(id) AS max_id,
       sum(age)::BIGINT AS sum_age, avg(age)::DOUBLE AS avg_age, sum(id)::BIGINT AS sum_id
FROM people
"""

PEOPLE_UNDER_20_SQL = "SELECT seq, name, age, id, group_id FROM people WHERE age < 20"

TEENAGERS_SQL = "SELECT seq, name, age FROM people WHERE age BETWEEN 13 AND 19"

DISTINCT_NAMES_SQL = "SELECT DISTINCT name FROM people"

PEOPLE_BY_NAME_SQL = """
SELECT name, count(*)::BIGINT AS n_rows, count(age)::BIGINT AS age_count, avg(age)::DOUBLE AS avg_age,
       max(id) AS max_id
FROM people GROUP BY name
"""

PEOPLE_MOVING_AVERAGE_SQL = """
SELECT seq, name, age,
       avg(age) OVER (ORDER BY seq ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)::DOUBLE AS avg_age
FROM people
"""

CONFORMED_PEOPLE_SQL = """
SELECT name, CAST(age AS DECIMAL(38, 0)) AS age, CAST(id AS DECIMAL(38, 0)) AS id FROM people
"""

DERIVED_PERSON_COLUMNS_SQL = """
SELECT seq, name AS username, age, age < 20 AS teenager, age + 3 AS age_in_3_years, id AS person_id
FROM people
"""

KEPT_AND_MAPPED_PEOPLE_SQL = """
SELECT seq, name, age + 5 AS age_plus_5, id FROM people WHERE age IS NOT NULL AND age < 40
"""


def database_roundtrip(spark: SparkSession, folder: str, url: str | None = None,
                       table: str = "people_copy", partitions: int = 8) -> DataFrame:
    """Save the person table to a relational database and read it back in parallel ranges of seq.

    ``url`` defaults to an in-memory embedded Derby database, which lives in
    the driver's JVM and so is visible to tasks of a local session only; on a
    cluster pass the URL of a database every executor can reach.
    """
    import uuid

    from tidemark.sources.files import jdbc_roundtrip

    url = url or f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:8]};create=true"
    people = _people(spark, folder).select(*PERSON_COLUMNS)
    return jdbc_roundtrip(people, url, table, "seq", partitions)


PEOPLE_ROWS_SQL = "SELECT seq, name, age, id, group_id FROM people"
