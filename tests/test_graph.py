import pytest
from pyspark.sql import functions as F

from tidemark.operators import graph as gr
from tidemark.plans import graph as jobs

from .oracle import assert_same_rows

CASES = [
    (jobs.build_graph, jobs.BUILD_GRAPH_SQL),
    (jobs.members_over_30, jobs.MEMBERS_OVER_30_SQL),
    (jobs.follow_triplets, jobs.TRIPLETS_SQL),
    (jobs.strong_follows, jobs.STRONG_FOLLOWS_SQL),
    (jobs.member_degrees, jobs.MEMBER_DEGREES_SQL),
    (jobs.balanced_members, jobs.BALANCED_MEMBERS_SQL),
    (jobs.oldest_follower, jobs.OLDEST_FOLLOWER_SQL),
    (jobs.distinct_follow_counts, jobs.DISTINCT_FOLLOW_COUNTS_SQL),
    (jobs.likes_received, jobs.LIKES_RECEIVED_SQL),
    (jobs.member_triangles, jobs.MEMBER_TRIANGLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _social(spark):
    # Invented members; 30 follows 20 twice.
    vertices = spark.createDataFrame(
        [(10, "Mara", 31), (20, "Nils", 44), (30, "Oona", 29), (40, "Piet", 52), (50, "Quin", 38)], "id long, name string, age int")
    edges = spark.createDataFrame(
        [(10, 20, 6), (20, 10, 2), (30, 20, 1), (40, 10, 9), (50, 40, 4), (30, 10, 5), (30, 20, 8)], "src long, dst long, likes int")
    return gr.build_graph(vertices, edges)


def test_social_graph_answers(spark):
    g = _social(spark)
    deg = {r.id: (r.in_degree, r.out_degree) for r in gr.degrees(g).collect()}
    assert deg == {10: (3, 1), 20: (3, 1), 30: (0, 3), 40: (1, 1), 50: (0, 1)}
    oldest = {r.id: r.follower_name for r in gr.oldest_follower(g).collect()}
    assert oldest == {10: "Piet", 20: "Mara", 30: None, 40: "Quin", 50: None}
    assert [r.id for r in gr.balanced_vertices(g).collect()] == [40]
    strong = sorted((r.src, r.dst, r.likes) for r in gr.strong_edges(g).collect())
    assert strong == [(10, 20, 6), (30, 20, 8), (40, 10, 9)]
    assert sorted(r.id for r in gr.filter_vertices(g, F.col("age") > 30).collect()) == [10, 20, 40, 50]


def test_unknown_endpoints_become_vertices(spark):
    vertices = spark.createDataFrame([(1, "a", 20)], "id long, name string, age int")
    edges = spark.createDataFrame([(1, 9, 1), (9, 9, 2), (8, 1, 1)], "src long, dst long, likes int")
    g = gr.build_graph(vertices, edges)
    assert sorted((r.id, r.name) for r in g.vertices.collect()) == [(1, "a"), (8, None), (9, None)]
    deg = {r.id: (r.in_degree, r.out_degree) for r in gr.degrees(g).collect()}
    assert deg == {1: (1, 1), 8: (0, 1), 9: (2, 1)}
    assert sum(v[0] for v in deg.values()) == edges.count()


def test_join_vertices_defaults(spark):
    g = _social(spark)
    extra = spark.createDataFrame([(10, 5)], "id long, score long")
    got = {r.id: r.score for r in gr.join_vertices(g, extra, {"score": 0}).collect()}
    assert got[10] == 5 and got[50] == 0 and len(got) == 5


def test_triangles_of_a_small_graph(spark):
    # 1-2-3 is a triangle whose links point both ways and repeat, 4 hangs on 3, 5 only follows itself.
    vertices = spark.createDataFrame([(i, f"m{i}", 20) for i in range(1, 6)], "id long, name string, age int")
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1), (3, 1), (4, 3), (5, 5), (None, 1)], "src long, dst long")
    got = {r.id: (r.neighbours, r.triangles, r.clustering) for r in gr.triangles(gr.Graph(vertices, edges)).collect()}
    assert got == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, pytest.approx(1 / 3)), 4: (1, 0, None), 5: (0, 0, None)}


def steps_from(edges, source):
    """Breadth-first search in plain Python."""
    steps, newest = {source: 0}, [source]
    while newest:
        ahead = {src for src, dst in edges if dst in newest and src not in steps}
        steps |= {i: max(steps.values()) + 1 for i in ahead}
        newest = ahead
    return steps


def test_distances_on_a_long_path_and_a_circle(spark):
    edges = [(i + 1, i) for i in range(11)] + [(0, 20), (20, 21), (21, 0), (30, 31), (5, 5), (3, 1)]
    vertices = spark.createDataFrame([(i,) for i in {i for edge in edges for i in edge}], "id long")
    g = gr.Graph(vertices, spark.createDataFrame(edges, "src long, dst long"))
    got = {(r.source_id, r.id): r.steps for r in gr.distances(g, spark.createDataFrame([(0,), (21,), (99,)], "id long"), merge_every=3).collect()}
    assert got == {(s, i): n for s in (0, 21) for i, n in steps_from(edges, s).items()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_follow_distances_match_a_search(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in jobs.follow_distances(spark, folder).collect()]
    edges = {(r.src, r.dst) for r in jobs.follower_graph(spark, folder).edges.collect() if None not in (r.src, r.dst)}
    followers = jobs.distinct_follow_counts(spark, folder).orderBy(F.desc("followers"), "id").limit(5).collect()
    assert sorted(got) == sorted((r.id, i, n) for r in followers for i, n in steps_from(edges, r.id).items())
