"""Property-graph operators over a vertex table ``(id, attrs...)`` and an edge table ``(src, dst, attrs...)``.

A graph is two DataFrames.  One message round (send along every edge, merge
at the destination) is an aggregate over the edge table, whose partial
(map-side) phase collapses a heavily followed vertex into one value per task
before the shuffle.  Endpoint attributes come from equi-joins on the id, and
adaptive execution splits the partitions of heavily followed ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import join_hot
from tidemark.session import checkpoint_root


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Add every edge endpoint without a vertex row, with null attributes; ids stay unique."""
    ends = (edges.select(F.col("src").alias("id"))
            .union(edges.select(F.col("dst").alias("id"))).distinct())
    unknown = ends.join(vertices.select("id"), "id", "left_anti")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in vertices.schema.fields if f.name != "id"]
    return Graph(vertices.unionByName(unknown.select("id", *fill)), edges)


def filter_vertices(g: Graph, predicate: Column) -> DataFrame:
    """Vertices satisfying ``predicate``, attributes unchanged."""
    return g.vertices.where(predicate)


def triplets(g: Graph, edges: DataFrame | None = None) -> DataFrame:
    """Every edge with both endpoints' attributes (null when an endpoint has no vertex row)."""
    edges = g.edges if edges is None else edges
    attrs = [c for c in g.vertices.columns if c != "id"]
    src = g.vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in attrs])
    dst = g.vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def strong_edges(g: Graph, threshold: int = 5, weight: str = "likes") -> DataFrame:
    """Triplets of edges whose own weight is strictly above ``threshold``."""
    return triplets(g, g.edges.where(F.col(weight) > threshold))


def degrees(g: Graph, distinct: bool = False) -> DataFrame:
    """``in_degree`` and ``out_degree`` of every vertex, 0 when it has no edge.

    With ``distinct=True`` parallel edges count once.
    """
    edges = g.edges.select("src", "dst")
    if distinct:
        edges = edges.distinct()
    ins = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    outs = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (g.vertices.join(ins, "id", "left").join(outs, "id", "left")
            .fillna(0, subset=["in_degree", "out_degree"]))


def balanced_vertices(g: Graph) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    d = degrees(g)
    return d.where(F.col("in_degree") == F.col("out_degree")).withColumn("degree", F.col("in_degree"))


def aggregate_messages(g: Graph, message: Column, merges: dict[str, callable]) -> DataFrame:
    """One round: every edge sends ``message`` to its ``dst``; ``merges`` combine them there.

    Returns one row per receiving id with a column per merge.
    """
    sent = g.edges.select(F.col("dst").alias("id"), message.alias("_msg"))
    return sent.groupBy("id").agg(*[fn(F.col("_msg")).alias(name) for name, fn in merges.items()])


def oldest_follower(g: Graph, age: str = "age", name: str = "name") -> DataFrame:
    """For every vertex, the follower with the largest known age; equal ages go to the lowest id."""
    ages = g.vertices.where(F.col(age).isNotNull()).select(
        F.col("id").alias("src"), F.col(age).alias("_age"), F.col(name).alias("_name"))
    followers = g.edges.select("src", "dst").join(ages, "src")
    best = followers.groupBy(F.col("dst").alias("id")).agg(
        F.max(F.struct(F.col("_age"), (-F.col("src")).alias("_neg"), F.col("src"), F.col("_name"))).alias("_best"))
    return g.vertices.join(best, "id", "left").select(
        "id", F.col(name).alias(name), F.col("_best.src").alias("follower_id"),
        F.col("_best._name").alias("follower_name"), F.col("_best._age").alias("follower_age"))


def map_vertices(g: Graph, attribute: Callable[..., Column], name: str) -> Graph:
    """Replace the vertices' attributes by one that ``attribute`` derives from them; ids and edges stay.

    ``attribute`` takes the old attributes as columns, so it may be a column
    expression or a vectorised user function.
    """
    attrs = [F.col(c) for c in g.vertices.columns if c != "id"]
    return Graph(g.vertices.select("id", attribute(*attrs).alias(name)), g.edges)


def follow_suggestions(g: Graph, k: int = 10) -> DataFrame:
    """For every vertex the ``k`` others that most of those it follows follow too, and it does not.

    Parallel edges and self-loops do not count, ties go to the lower id.  Paths
    of two edges are counted within each task before they are shuffled.
    """
    links = g.edges.where("src != dst").select("src", "dst").distinct()
    known = g.vertices.select("id")
    second = links.select(F.col("src").alias("between"), F.col("dst").alias("suggested_id"))
    second = second.join(known, F.col("suggested_id") == F.col("id"), "left_semi")
    paths = (links.join(known, F.col("src") == F.col("id"), "left_semi")
             .join(second, F.col("dst") == F.col("between")).where("src != suggested_id")
             .groupBy(F.col("src").alias("follower"), "suggested_id").agg(F.count(F.lit(1)).alias("via")))
    new = paths.join(links, (F.col("follower") == F.col("src")) & (F.col("suggested_id") == F.col("dst")), "left_anti")
    order = Window.partitionBy("follower").orderBy(F.desc("via"), "suggested_id")
    best = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = g.vertices.select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return best.join(names, "suggested_id").select(F.col("follower").alias("id"), "rank", "suggested_id", "suggested_name", "via")


def influence(g: Graph, damping: float = 0.85, tolerance: float = 2e-4, steps: int = 4) -> DataFrame:
    """``id`` and ``score`` of every vertex: the share of a random walk along the edges that it receives.

    A walker follows an edge with probability ``damping``, otherwise, or at a
    vertex without outgoing edges, it jumps anywhere.  Jumps reach all vertices
    alike, so scores need no count of them until they are scaled to a sum of 1.
    After every ``steps`` steps the scores are checkpointed, and the walk ends
    when none has changed by more than ``tolerance`` of itself.
    """
    checkpoint_root(g.vertices.sparkSession)
    outgoing = g.edges.groupBy(F.col("src").alias("_src")).agg(F.count(F.lit(1)).alias("_out"))
    links = (g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n")).join(outgoing, F.col("src") == F.col("_src"))
             .select("src", "dst", (F.col("_n") / F.col("_out")).alias("part")).checkpoint())
    scores, change = g.vertices.select("id", F.lit(1.0).alias("score")), 1.0
    while change > tolerance:
        scores = scores.select("id", "score", F.col("score").alias("before"))
        for _ in range(steps):
            received = (links.join(scores, F.col("src") == F.col("id")).groupBy(F.col("dst").alias("_dst"))
                        .agg(F.sum(F.col("score") * F.col("part")).alias("received")))
            scores = scores.join(received, F.col("id") == F.col("_dst"), "left").select(
                "id", (1 + damping * F.coalesce("received", F.lit(0.0))).alias("score"), "before")
        scores = scores.checkpoint()
        total, change = scores.agg(F.sum("score"), F.coalesce(F.max(F.col("score") / F.col("before") - 1), F.lit(0.0))).first()
    return scores.select("id", (F.col("score") / F.lit(total)).alias("score"))


def neighbours(g: Graph) -> DataFrame:
    """Pairs ``a, b`` with ``a < b`` that at least one edge joins, in either direction."""
    return (g.edges.where("src != dst")
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def triangles(g: Graph) -> DataFrame:
    """Every vertex with its number of ``neighbours`` and of ``triangles``, and how ``clustering`` links them.

    Each link belongs to its end with fewer neighbours, so that no vertex owns
    more than the square root of twice the number of links, however many follow
    it.  The third corners over a link are what the lists of its two ends share:
    only corners of true triangles become rows.
    """
    checkpoint_root(g.vertices.sparkSession)
    links = neighbours(g).checkpoint()
    counts = (links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
              .agg(F.count(F.lit(1)).alias("neighbours")).checkpoint())
    for end in ("a", "b"):
        links = links.join(counts.select(F.col("id").alias(end), F.struct("neighbours", "id").alias(f"_{end}")), end)
    owned = links.select(F.least("_a", "_b")["id"].alias("owner"), F.greatest("_a", "_b")["id"].alias("other")).checkpoint()
    lists = owned.groupBy("owner").agg(F.collect_list("other").alias("others"))
    over = join_hot(owned, lists.select(F.col("owner").alias("other"), F.col("others").alias("further")), ["other"])
    corners = (over.join(lists, "owner").select("owner", "other", F.array_intersect("others", "further").alias("third"))
               .where(F.size("third") > 0))
    at_ends = F.array(*[F.struct(F.col(end).alias("id"), F.size("third").cast("long").alias("n")) for end in ("owner", "other")])
    at_third = F.transform("third", lambda x: F.struct(x.alias("id"), F.lit(1).cast("long").alias("n")))
    found = (corners.select(F.explode(F.concat(at_ends, at_third)).alias("at")).groupBy("at.id")
             .agg(F.sum("at.n").alias("triangles")))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (g.vertices.join(counts, "id", "left").join(found, "id", "left").fillna(0, ["neighbours", "triangles"])
            .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs)))


def distances(g: Graph, sources: DataFrame, merge_every: int = 8) -> DataFrame:
    """Fewest steps against the edges from each id of ``sources`` to every vertex it reaches: ``source_id, id, steps``.

    Each step follows the links of the vertices reached last, so a link is used
    once for each source.  Every step is checkpointed, and after ``merge_every``
    of them the steps become one table, so that plans stay short on long paths.
    """
    checkpoint_root(g.vertices.sparkSession)
    links = g.edges.where("src != dst").select("src", "dst").distinct().checkpoint()
    newest = (sources.select("id").distinct().join(g.vertices, "id", "left_semi")
              .select(F.col("id").alias("source_id"), "id", F.lit(0).alias("steps")).checkpoint())
    reached, steps = newest, 0
    while not newest.isEmpty():
        steps += 1
        ahead = (links.join(newest, F.col("dst") == F.col("id"))
                 .select("source_id", F.col("src").alias("id"), F.lit(steps).alias("steps")).distinct())
        newest = ahead.join(reached, ["source_id", "id"], "left_anti").checkpoint()
        reached = reached.unionByName(newest)
        if steps % merge_every == 0:
            reached = reached.checkpoint()
    return reached


def join_vertices(g: Graph, table: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Attach the columns of ``table`` (keyed by ``id``) to every vertex; missing values take ``defaults``."""
    joined = g.vertices.join(table, "id", "left")
    return joined.fillna(defaults) if defaults else joined
