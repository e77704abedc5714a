"""Department jobs: flatten the nested employee lists, clean them, and rebuild rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import nested
from tidemark.tables import read_table

EMPLOYEE_FIELDS = ["firstName", "lastName", "email", "salary"]
NAMED_FIRST_NAMES = ["Saga", "Toivo"]


def _departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")


def listed_employees(departments: DataFrame) -> DataFrame:
    """One flat row per list element: record, department fields, position and employee fields."""
    exploded = nested.explode_list(
        departments,
        ["record_id", F.col("department.id").alias("dept_id"), F.col("department.name").alias("dept_name")],
        "employees")
    return exploded.select("record_id", "dept_id", "dept_name", "pos",
                           *[F.col("_elem")[f].alias(f) for f in EMPLOYEE_FIELDS])


def filled_employees(departments: DataFrame) -> DataFrame:
    """Listed employees with missing text fields replaced by ``--``."""
    flat = listed_employees(departments).select("record_id", "pos", *EMPLOYEE_FIELDS)
    return nested.fill_text(flat, ["firstName", "lastName", "email"])


def department_employees(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per listed employee, with the department's id and name."""
    return listed_employees(_departments(spark, folder))


def employees_named(spark: SparkSession, folder: str) -> DataFrame:
    """Listed employees whose first name is Saga or Toivo."""
    flat = listed_employees(_departments(spark, folder))
    return flat.where(F.col("firstName").isin(NAMED_FIRST_NAMES)).select(
        "record_id", "pos", *EMPLOYEE_FIELDS)


def fill_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listed employees with missing first names, last names and emails shown as ``--``."""
    return filled_employees(_departments(spark, folder))


def employees_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listed employees lacking a first or a last name."""
    filled = filled_employees(_departments(spark, folder))
    return filled.where(nested.any_equals(["firstName", "lastName"]))


def last_names_per_first_name(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct last names each first name occurs with."""
    filled = filled_employees(_departments(spark, folder))
    return filled.groupBy("firstName").agg(F.count_distinct("lastName").alias("distinct_last_names"))


def salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total, mean, sample deviation and extremes of listed salaries."""
    flat = listed_employees(_departments(spark, folder))
    return flat.agg(
        F.count("salary").alias("n"), F.sum("salary").alias("total"), F.avg("salary").alias("mean"),
        F.stddev_samp("salary").alias("stddev"), F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"))


def department_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """One roster per department id: largest name, sorted distinct employees and their count."""
    records = _departments(spark, folder).where(F.col("department.id").isNotNull()).select(
        F.col("department.id").alias("dept_id"), F.col("department.name").alias("dept_name"), "employees")
    names = records.groupBy("dept_id").agg(F.max("dept_name").alias("dept_name"))
    members = records.select("dept_id", F.explode("employees").alias("employee"))
    lists = nested.nest_distinct(members, "dept_id", "employee", "employees")
    element_type = records.schema["employees"].dataType
    employees = F.coalesce(F.col("employees"), F.array().cast(element_type))
    return (names.join(lists, "dept_id", "left")
            .select("dept_id", "dept_name", F.size(employees).alias("n_employees"),
                    employees.alias("employees")))


# DuckDB statements over ``departments``.
LISTED_EMPLOYEES_SQL = """
WITH listed AS (
  SELECT record_id, department.id AS dept_id, department.name AS dept_name,
         generate_subscripts(employees, 1) AS pos, unnest(employees) AS e
  FROM departments
)
"""

DEPARTMENT_EMPLOYEES_SQL = LISTED_EMPLOYEES_SQL + """
SELECT record_id, dept_id, dept_name, pos::INTEGER AS pos,
       e.firstName AS firstName, e.lastName AS lastName, e.email AS email, e.salary AS salary
FROM listed
"""

EMPLOYEES_NAMED_SQL = LISTED_EMPLOYEES_SQL + """
SELECT record_id, pos::INTEGER AS pos, e.firstName AS firstName, e.lastName AS lastName,
       e.email AS email, e.salary AS salary
FROM listed WHERE e.firstName IN ('Saga', 'Toivo')
"""

FILLED_EMPLOYEES_SQL = LISTED_EMPLOYEES_SQL + """
, filled AS (
  SELECT record_id, pos::INTEGER AS pos, coalesce(e.firstName, '--') AS firstName,
         coalesce(e.lastName, '--') AS lastName, coalesce(e.email, '--') AS email, e.salary AS salary
  FROM listed
)
"""

FILL_MISSING_NAMES_SQL = FILLED_EMPLOYEES_SQL + "SELECT * FROM filled"

EMPLOYEES_MISSING_NAMES_SQL = FILLED_EMPLOYEES_SQL + """
SELECT * FROM filled WHERE firstName = '--' OR lastName = '--'
"""

LAST_NAMES_PER_FIRST_NAME_SQL = FILLED_EMPLOYEES_SQL + """
SELECT firstName, count(DISTINCT lastName)::BIGINT AS distinct_last_names FROM filled GROUP BY firstName
"""

SALARY_STATS_SQL = LISTED_EMPLOYEES_SQL + """
SELECT count(e.salary)::BIGINT AS n, sum(e.salary)::BIGINT AS total, avg(e.salary)::DOUBLE AS mean,
       stddev_samp(e.salary)::DOUBLE AS stddev, min(e.salary) AS min_salary, max(e.salary) AS max_salary
FROM listed
"""

DEPARTMENT_ROSTERS_SQL = """
WITH records AS (
  SELECT department.id AS dept_id, department.name AS dept_name, employees
  FROM departments WHERE department.id IS NOT NULL
), names AS (
  SELECT dept_id, max(dept_name) AS dept_name FROM records GROUP BY dept_id
), members AS (
  SELECT DISTINCT dept_id, e FROM (SELECT dept_id, unnest(employees) AS e FROM records) WHERE e IS NOT NULL
), lists AS (
  SELECT dept_id, list(e ORDER BY e.firstName NULLS FIRST, e.lastName NULLS FIRST,
                          e.email NULLS FIRST, e.salary NULLS FIRST) AS employees
  FROM members GROUP BY dept_id
)
SELECT n.dept_id, n.dept_name, len(coalesce(l.employees, []))::INTEGER AS n_employees,
       coalesce(l.employees, []) AS employees
FROM names n LEFT JOIN lists l USING (dept_id)
"""
