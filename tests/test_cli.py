from tidemark.__main__ import jobs, main


def test_lists_the_jobs():
    names = jobs()
    assert {"top_projects", "bot_counts", "oldest_follower", "smoothed_values", "sales_timeline"} <= set(names)
    assert not {"edit_source", "decoded_edits", "_log"} & set(names)


def test_runs_a_job_and_writes_it(spark, sf0001, scratch):
    assert main(["run", "top_projects", "--tables", sf0001, "--out", f"{scratch}/top"]) == 0
    rows = spark.read.parquet(f"{scratch}/top").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and rows


def test_unknown_job(sf0001):
    assert main(["run", "no_such_job", "--tables", sf0001]) == 2
