import pytest
from pyspark.sql import functions as F

from tidemark.operators import relational as rel
from tidemark.plans import people as jobs

from .oracle import assert_same_rows

CASES = [
    (jobs.people_teams_inner, jobs.PEOPLE_TEAMS_INNER_SQL),
    (jobs.people_teams_left, jobs.PEOPLE_TEAMS_LEFT_SQL),
    (jobs.people_teams_right, jobs.PEOPLE_TEAMS_RIGHT_SQL),
    (jobs.people_teams_full, jobs.PEOPLE_TEAMS_FULL_SQL),
    (jobs.people_with_team, jobs.PEOPLE_WITH_TEAM_SQL),
    (jobs.people_without_team, jobs.PEOPLE_WITHOUT_TEAM_SQL),
    (jobs.people_summary, jobs.PEOPLE_SUMMARY_SQL),
    (jobs.people_under_20, jobs.PEOPLE_UNDER_20_SQL),
    (jobs.people_teenagers_sql, jobs.TEENAGERS_SQL),
    (jobs.distinct_names, jobs.DISTINCT_NAMES_SQL),
    (jobs.people_by_name, jobs.PEOPLE_BY_NAME_SQL),
    (jobs.people_moving_average, jobs.PEOPLE_MOVING_AVERAGE_SQL),
    (jobs.conform_people, jobs.CONFORMED_PEOPLE_SQL),
    (jobs.people_derived_columns, jobs.DERIVED_PERSON_COLUMNS_SQL),
    (jobs.people_map_rows, jobs.KEPT_AND_MAPPED_PEOPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _people(spark):
    # Invented person records.
    rows = [(1, "Ilse", 41, 7), (2, "Tomas", 23, 3), (3, "Ilse", 35, 7),
            (4, "Bea", 23, 9), (5, "Juno", 58, 2), (6, "Tomas", 11, 3)]
    return spark.createDataFrame(rows, "seq long, name string, age long, id long")


def test_moving_average_small_buckets_match_whole_window(spark):
    people = _people(spark)
    for size in (1, 2, 3, 4, 100):
        got = rel.moving_average(people, "age", "seq", 1, 1, "avg_age", rows_per_bucket=size)
        values = [round(r.avg_age, 4) for r in got.orderBy("seq").collect()]
        assert values == [32.0, 33.0, 27.0, 38.6667, 30.6667, 34.5], size


def test_moving_average_wide_frame_and_gaps(spark):
    rows = [(s * 7 + (s % 3), float(s) if s % 5 else None) for s in range(200)]
    df = spark.createDataFrame(rows, "seq long, v double")
    got = rel.moving_average(df, "v", "seq", 3, 2, "m", rows_per_bucket=7)
    got = {r.seq: r.m for r in got.collect()}
    ordered = sorted(rows)
    for i, (seq, _) in enumerate(ordered):
        frame = [v for _, v in ordered[max(0, i - 3): i + 3] if v is not None]
        want = sum(frame) / len(frame) if frame else None
        assert (got[seq] is None and want is None) or abs(got[seq] - want) < 1e-9


def test_rows_are_numbered_per_key(spark):
    df = spark.createDataFrame([(k, s) for k in ("a", None) for s in [5, 100, 101, 7, 10_000, 3]], "k string, seq long")
    got = {(r.k, r.seq): r.pos for r in rel.number_rows(df, ["seq"], keys=("k",)).collect()}
    assert got == {(k, s): i for k in ("a", None) for i, s in enumerate([3, 5, 7, 100, 101, 10_000], 1)}


def test_a_far_off_value_leaves_ranges_even(spark):
    df = spark.range(20_000).union(spark.createDataFrame([(10**15,)], "id long"))
    ranges = df.repartitionByRange(8, "id").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert ranges <= 2 * 20_001 / 8
    assert rel.number_rows(df, ["id"]).where("id = 1000000000000000").first().pos == 20_001


def test_summary_of_the_six_people(spark):
    people = _people(spark)
    row = people.agg(F.count(F.lit(1)), F.sum("age"), F.avg("age"), F.count_distinct("name"), F.sum("id")).first()
    assert tuple(row)[:2] == (6, 191) and round(row[2], 4) == 31.8333 and row[3] == 4 and row[4] == 31
    first_last = rel.summarize(people, "seq", "name", "age").first()
    assert tuple(first_last) == ("Ilse", 11)


def test_conform_names_missing_column(spark):
    people = _people(spark).drop("age")
    with pytest.raises(ValueError, match="age"):
        rel.conform(people, jobs.PERSON_RECORD)
    upper = _people(spark).withColumnRenamed("name", "NAME")
    assert rel.conform(upper, jobs.PERSON_RECORD).columns == ["name", "age", "id"]


def test_join_with_small_falls_back_beyond_limit(spark):
    left = spark.range(10).withColumnRenamed("id", "k")
    right = spark.range(5).withColumnRenamed("id", "k")
    assert rel.join_with_small(left, right, "k", max_rows=2).count() == 5
    assert rel.join_with_small(left, right, "k", max_rows=10).count() == 5


def test_join_row_counts_on_persons_and_groups(spark):
    person = spark.createDataFrame([(0, "a", 0), (1, "b", 1), (2, "c", 1)], "id int, name string, group_id int")
    group = spark.createDataFrame([(0, "x"), (1, "y"), (2, "z")], "gid int, department string")
    cond = person["group_id"] == group["gid"]
    counts = {how: person.join(group, cond, how).count()
              for how in ["inner", "full", "left", "right", "left_semi", "left_anti"]}
    assert counts == {"inner": 3, "full": 4, "left": 3, "right": 4, "left_semi": 3, "left_anti": 0}


def test_join_large_strategies(spark, capsys):
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.range(50).withColumnRenamed("id", "k")
    for strategy, node in (("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")):
        joined = rel.join_large(left, right, "k", strategy=strategy)
        assert joined.count() == 50
        joined.explain()
        assert node in capsys.readouterr().out


def test_shuffle_sizing_and_checkpoint_root(spark):
    from tidemark.session import checkpoint_root, run_folder, shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 409600
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    first, second = run_folder(spark, "x"), run_folder(spark, "x")
    assert first != second and first.startswith(root)


def test_partitioned_moving_average_with_a_hot_key(spark):
    rows = [("hot" if i % 3 else f"k{i % 4}", i * 5 + (i % 2), float(i % 11) if i % 7 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t long, v double")
    got = {(r.g, r.t): r.m for r in rel.moving_average(df, "v", "t", 2, 1, "m", rows_per_bucket=9,
                                                         partition=("g",)).collect()}
    assert len(got) == 400
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, (_, t, _) in enumerate(ordered):
            frame = [v for _, _, v in ordered[max(0, i - 2): i + 2] if v is not None]
            want = sum(frame) / len(frame) if frame else None
            assert (got[(key, t)] is None and want is None) or abs(got[(key, t)] - want) < 1e-9


def test_group_multi_agg_keeps_two_aggregates_of_one_column(spark):
    got = rel.group_multi_agg(_people(spark), ["name"], [("age", "max"), ("age", "avg"), ("id", "max")])
    ilse = got.where("name = 'Ilse'").first()
    assert (ilse["max(age)"], ilse["avg(age)"], ilse["max(id)"]) == (41, 38.0, 7)


def test_database_roundtrip_reads_back_in_parallel(spark, odd):
    from .oracle import assert_same_rows
    back = jobs.database_roundtrip(spark, odd, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert_same_rows(back, odd, jobs.PEOPLE_ROWS_SQL)
