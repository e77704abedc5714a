"""Laws that must hold for any input, checked on generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import graph as gr
from tidemark.operators import text
from tidemark.operators.pageviews import views_per_project
from tidemark.sources.pageview import parse_pageview_lines, valid_pageviews

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

field = st.text(alphabet=st.sampled_from(list("ab_Z1 -+\t\r\n") + ["é", "😀", " "]), max_size=6)
number = st.one_of(st.integers(-10**20, 10**20).map(str), field)


@SETTINGS
@given(st.lists(st.tuples(field, field, number, number, st.booleans()), max_size=30))
def test_every_line_is_valid_or_rejected(spark, parts):
    lines = [" ".join(p[:4]) + (" extra" if p[4] else "") for p in parts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id long, line string")
    parsed = parse_pageview_lines(df)
    valid = parsed.where("reason is null").count()
    assert valid + parsed.where("reason is not null").count() == len(lines)
    expected = 0
    for t in lines:
        f = t.split(" ")
        ok = len(f) >= 4 and all(_whole64(x) for x in f[2:4])
        expected += ok
    assert valid == expected


def _whole64(x):
    body = x[1:] if x[:1] in "+-" and x[:1] else x
    return bool(body) and all(c in "0123456789" for c in body) and -2**63 <= int(x) < 2**63


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("aA, \t\n\r\f.") + [" ", "é"]), max_size=20), max_size=15),
       st.integers(1, 5))
def test_word_counts_sum_to_token_count_and_survive_repartitioning(spark, lines, parts):
    df = spark.createDataFrame([(t,) for t in lines], "value string")
    counts = {r.word: r.n for r in text.word_count(df.repartition(parts), "value").collect()}
    tokens = [w for t in lines for w in _split(t)]
    assert sum(counts.values()) == len(tokens)
    assert counts == {w: tokens.count(w) for w in set(tokens)}


def _split(t):
    out, cur = [], ""
    for c in t:
        if c in " \t\n\r\f":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += c
    return out + ([cur] if cur else [])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(1, 10), st.integers(1, 9)), max_size=40))
def test_degrees_sum_to_edge_count(spark, edges):
    vertices = spark.createDataFrame([(i, f"m{i}", 20 + i) for i in range(1, 6)], "id long, name string, age int")
    e = spark.createDataFrame(edges, "src long, dst long, likes int")
    d = gr.degrees(gr.build_graph(vertices, e)).agg(F.sum("in_degree"), F.sum("out_degree"), F.count("*")).first()
    assert (d[0] or 0) == len(edges) and (d[1] or 0) == len(edges)
    ids = {i for i in range(1, 6)} | {s for s, _, _ in edges} | {t for _, t, _ in edges}
    assert d[2] == len(ids)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["en", "en.m", "de", ""]), st.integers(-5, 50)), max_size=30),
       st.integers(1, 4))
def test_views_sum_to_requests(spark, rows, parts):
    lines = [f"{p} T {r} 10" for p, r in rows]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id long, line string").repartition(parts)
    log = valid_pageviews(df)
    total = views_per_project(log).agg(F.sum("views")).first()[0]
    assert (total or 0) == sum(r for _, r in rows)
