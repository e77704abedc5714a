"""Follower-graph jobs over ``members`` (vertices) and ``follows`` (edges src -> dst)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import graph as gr
from tidemark.tables import read_table

EDGE_ATTRS = ["src", "dst", "likes", "src_name", "src_age", "dst_name", "dst_age"]


def follower_graph(spark: SparkSession, folder: str) -> gr.Graph:
    """The follower graph: members plus every edge endpoint without a member row."""
    members = read_table(spark, folder, "members").select("id", "name", "age")
    follows = read_table(spark, folder, "follows").select("src", "dst", "likes")
    return gr.build_graph(members, follows)


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The graph's vertex set: every member and every unknown edge endpoint."""
    return follower_graph(spark, folder).vertices


def members_over_30(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose known age is above 30."""
    members = read_table(spark, folder, "members").select("id", "name", "age")
    return members.where(F.col("age") > 30)


def _member_graph(spark: SparkSession, folder: str) -> gr.Graph:
    members = read_table(spark, folder, "members").select("id", "name", "age")
    follows = read_table(spark, folder, "follows").select("src", "dst", "likes")
    return gr.Graph(members, follows)


def follow_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every follow edge with both endpoints' names and ages."""
    return gr.triplets(_member_graph(spark, folder)).select(*EDGE_ATTRS)


def strong_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Follow edges with more than five likes, with both endpoints' names and ages."""
    return gr.strong_edges(_member_graph(spark, folder), 5).select(*EDGE_ATTRS)


def member_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every vertex, parallel edges counted."""
    return gr.degrees(follower_graph(spark, folder)).select("id", "name", "age", "in_degree", "out_degree")


def balanced_members(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices followed by as many edges as they follow."""
    return gr.balanced_vertices(follower_graph(spark, folder)).select("id", "name", "age", "degree")


def oldest_follower(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its oldest follower (lowest id on equal ages)."""
    return gr.oldest_follower(follower_graph(spark, folder))


def distinct_follow_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct followers and distinct followed members of every vertex."""
    d = gr.degrees(follower_graph(spark, folder), distinct=True)
    return d.select("id", F.col("in_degree").alias("followers"), F.col("out_degree").alias("following"))


def likes_received(spark: SparkSession, folder: str) -> DataFrame:
    """One message round: each edge sends its likes to the followed vertex."""
    g = _member_graph(spark, folder)
    got = gr.aggregate_messages(g, F.col("likes"), {
        "likes": lambda m: F.sum(m).cast("long"), "edges": lambda m: F.count(m), "max_likes": F.max})
    names = g.vertices.select("id", "name")
    return got.join(names, "id", "left").select("id", "name", "likes", "edges", "max_likes")


def age_group(name: Column, age: Column) -> Column:
    """The age rounded down to a multiple of ten."""
    return (F.floor(age / 10) * 10).cast("int")


def age_group_follows(spark: SparkSession, folder: str,
                      attribute: Callable[[Column, Column], Column] = age_group) -> DataFrame:
    """Follows and likes between groups of members; ``attribute`` gives a member's group from name and age."""
    groups = gr.map_vertices(follower_graph(spark, folder), attribute, "group")
    return (gr.triplets(groups).groupBy(F.col("src_group").alias("follower_group"), F.col("dst_group").alias("followed_group"))
            .agg(F.count(F.lit(1)).alias("follows"), F.sum("likes").cast("long").alias("likes")))


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten members each member may want to follow, by how many of those they follow do."""
    return gr.follow_suggestions(_member_graph(spark, folder))


def member_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its influence score, high when influential members follow it."""
    g = follower_graph(spark, folder)
    return gr.join_vertices(g, gr.influence(g)).select("id", "name", "score")


def member_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely knit each member's circle is: neighbours, triangles and clustering coefficient."""
    return gr.triangles(follower_graph(spark, folder)).select("id", "name", "neighbours", "triangles", "clustering")


def follow_distances(spark: SparkSession, folder: str, sources: list[int] | None = None) -> DataFrame:
    """Steps from follower to follower by which posts of the ``sources`` spread.

    Without ``sources``, those are the five members with the most distinct followers, lower ids first.
    """
    g = follower_graph(spark, folder)
    if sources is None:
        chosen = gr.degrees(g, distinct=True).orderBy(F.desc("in_degree"), "id").limit(5)
    else:
        chosen = spark.createDataFrame([(i,) for i in sources], "id long")
    return gr.distances(g, chosen)


# DuckDB statements over ``members`` and ``follows``.
AGE_GROUP_FOLLOWS_SQL = """
SELECT (floor(s.age / 10) * 10)::INTEGER AS follower_group, (floor(d.age / 10) * 10)::INTEGER AS followed_group,
       count(*)::BIGINT AS follows, sum(f.likes)::BIGINT AS likes
FROM follows f LEFT JOIN members s ON s.id = f.src LEFT JOIN members d ON d.id = f.dst GROUP BY ALL
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH links AS (
  SELECT DISTINCT src, dst FROM follows WHERE src <> dst
), paths AS (
  SELECT a.src AS id, b.dst AS suggested_id, count(*)::BIGINT AS via
  FROM links a JOIN links b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL
)
SELECT p.id, row_number() OVER (PARTITION BY p.id ORDER BY via DESC, suggested_id)::INTEGER AS rank,
       suggested_id, c.name AS suggested_name, via
FROM paths p JOIN members m ON m.id = p.id JOIN members c ON c.id = suggested_id
WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.src = p.id AND l.dst = suggested_id)
QUALIFY rank <= 10
"""

VERTICES_SQL = """
WITH vertices AS (
  SELECT id, name, age FROM members
  UNION ALL
  SELECT e.id, NULL, NULL FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e
  WHERE e.id NOT IN (SELECT id FROM members)
)
"""

BUILD_GRAPH_SQL = VERTICES_SQL + "SELECT id, name, age FROM vertices"

MEMBERS_OVER_30_SQL = "SELECT id, name, age FROM members WHERE age > 30"

TRIPLETS_SQL = """
SELECT f.src, f.dst, f.likes, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM follows f LEFT JOIN members s ON s.id = f.src LEFT JOIN members d ON d.id = f.dst
"""

STRONG_FOLLOWS_SQL = TRIPLETS_SQL + " WHERE f.likes > 5"

MEMBER_DEGREES_SQL = VERTICES_SQL + """
SELECT v.id, v.name, v.age,
       (SELECT count(*) FROM follows f WHERE f.dst = v.id)::BIGINT AS in_degree,
       (SELECT count(*) FROM follows f WHERE f.src = v.id)::BIGINT AS out_degree
FROM vertices v
"""

BALANCED_MEMBERS_SQL = "SELECT id, name, age, in_degree AS degree FROM (" + MEMBER_DEGREES_SQL + \
    ") WHERE in_degree = out_degree"

OLDEST_FOLLOWER_SQL = VERTICES_SQL + """
, ranked AS (
  SELECT f.dst AS id, m.id AS follower_id, m.name AS follower_name, m.age AS follower_age,
         row_number() OVER (PARTITION BY f.dst ORDER BY m.age DESC, m.id) AS rn
  FROM follows f JOIN members m ON m.id = f.src WHERE m.age IS NOT NULL
)
SELECT v.id, v.name, r.follower_id, r.follower_name, r.follower_age
FROM vertices v LEFT JOIN ranked r ON r.id = v.id AND r.rn = 1
"""

DISTINCT_FOLLOW_COUNTS_SQL = VERTICES_SQL + """
SELECT v.id,
       (SELECT count(DISTINCT f.src) FROM follows f WHERE f.dst = v.id)::BIGINT AS followers,
       (SELECT count(DISTINCT f.dst) FROM follows f WHERE f.src = v.id)::BIGINT AS following
FROM vertices v
"""

LIKES_RECEIVED_SQL = """
SELECT f.dst AS id, m.name, sum(f.likes)::BIGINT AS likes, count(*)::BIGINT AS edges, max(f.likes) AS max_likes
FROM follows f LEFT JOIN members m ON m.id = f.dst GROUP BY f.dst, m.name
"""

MEMBER_TRIANGLES_SQL = VERTICES_SQL + """
, pairs AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst
), triangles AS (
  SELECT x.a, x.b, y.b AS c FROM pairs x JOIN pairs y ON y.a = x.b JOIN pairs z ON z.a = x.a AND z.b = y.b
), corners AS (
  SELECT id, count(*) AS n FROM (SELECT unnest([a, b, c]) AS id FROM triangles) GROUP BY id
), ends AS (
  SELECT id, count(*) AS n FROM (SELECT unnest([a, b]) AS id FROM pairs) GROUP BY id
)
SELECT v.id, v.name, coalesce(e.n, 0)::BIGINT AS neighbours, coalesce(c.n, 0)::BIGINT AS triangles,
       CASE WHEN e.n > 1 THEN coalesce(c.n, 0) / (e.n * (e.n - 1) / 2) END AS clustering
FROM vertices v LEFT JOIN ends e ON e.id = v.id LEFT JOIN corners c ON c.id = v.id
"""
