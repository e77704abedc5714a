import pytest

from tidemark.plans import departments as jobs

from .oracle import assert_same_rows

CASES = [
    (jobs.department_employees, jobs.DEPARTMENT_EMPLOYEES_SQL),
    (jobs.employees_named, jobs.EMPLOYEES_NAMED_SQL),
    (jobs.fill_missing_names, jobs.FILL_MISSING_NAMES_SQL),
    (jobs.employees_missing_names, jobs.EMPLOYEES_MISSING_NAMES_SQL),
    (jobs.last_names_per_first_name, jobs.LAST_NAMES_PER_FIRST_NAME_SQL),
    (jobs.salary_stats, jobs.SALARY_STATS_SQL),
    (jobs.department_rosters, jobs.DEPARTMENT_ROSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


EMPLOYEE = "struct<firstName:string,lastName:string,email:string,salary:int>"


def _departments(spark):
    # Invented employees: two share a first name, one has no last name and one no first name.
    runa, otso = ("Runa", "Vik", "vik@example.net", 51000), ("Otso", None, "otso@example.net", 47500)
    brandt, holm = (None, "Brandt", None, 63000), ("Runa", "Holm", "holm@example.net", 39000)
    rows = [(11, ("d1", "Glaciology"), [runa, otso]), (12, ("d2", "Harbour Office"), [brandt]), (13, ("d1", "Glaciology"), [holm, runa]),
            (14, None, None), (15, ("d3", None), []), (16, ("d3", "Ceramics"), [None])]
    schema = f"record_id long, department struct<id:string,name:string>, employees array<{EMPLOYEE}>"
    return spark.createDataFrame(rows, schema)


def test_flatten_fill_and_stats(spark):
    deps = _departments(spark)
    flat = jobs.listed_employees(deps)
    assert flat.count() == 6
    filled = jobs.filled_employees(deps)
    missing = filled.where("firstName = '--' or lastName = '--'").count()
    assert missing == 3
    stats = jobs.listed_employees(deps).agg({"salary": "sum"}).first()[0]
    assert stats == 251500


def test_rosters(spark, tmp_path):
    deps = _departments(spark)
    path = str(tmp_path / "departments.parquet")
    deps.write.parquet(path)
    rows = {r.dept_id: r for r in jobs.department_rosters(spark, str(tmp_path)).collect()}
    assert rows["d1"].dept_name == "Glaciology"
    assert [(e.firstName, e.lastName) for e in rows["d1"].employees] == [("Otso", None), ("Runa", "Holm"), ("Runa", "Vik")]
    assert rows["d3"].n_employees == 0 and rows["d3"].employees == [] and rows["d3"].dept_name == "Ceramics"
    assert [e.firstName for e in rows["d2"].employees] == [None]


def test_fixture_salary_statistics_and_last_names(spark, tmp_path):
    from pyspark.sql import functions as F
    deps = _departments(spark).where("record_id <= 13")
    deps.write.parquet(str(tmp_path / "departments.parquet"))
    stats = jobs.salary_stats(spark, str(tmp_path)).first()
    assert (stats.n, stats.total, stats.mean) == (5, 251500, 50300.0)
    assert round(stats.stddev, 3) == 8628.441
    counts = {r.firstName: r.distinct_last_names for r in jobs.last_names_per_first_name(spark, str(tmp_path)).collect()}
    assert counts == {"Runa": 2, "Otso": 1, "--": 1}
    assert jobs.department_employees(spark, str(tmp_path)).count() == 5
    missing = jobs.employees_missing_names(spark, str(tmp_path))
    assert missing.select(F.countDistinct("firstName", "lastName")).first()[0] == 2 and missing.count() == 2
