"""Near-duplicate vectors and not-modified captures, on rows made up for the tests."""

import datetime as dt

import numpy as np

from millrace.llm import vectors
from millrace.llm.components import connected_components
from millrace.llm.revisits import resolve_revisits


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 60)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + pick.normal(size=16) * 0.12).tolist(), i % 40 % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (302, rows[0][1], None), (303, None, 0), (304, [], 0)]
    rows += [(305, [0.0] * 16, 0), (306, [float("nan")] * 16, 0), (307, [None] * 16, 0), (308, [float("inf")] * 16, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(df).collect()}
    usable = {i: (np.array(v), label) for i, v, label in rows if i <= 301}
    links = {
        i: [j for j, (b, m) in usable.items() if j != i and k == m and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93]
        for i, (a, k) in usable.items()
    }
    component = {i: i for i in usable}
    for _ in usable:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in usable}
    for i, *_ in rows:
        c = component.get(i, i)
        assert got[i] == (len(links.get(i, [])), c, c == i)
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 5), (5, 7), (5, 5), (3, 9), (9, 160), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    got = {r.vertex: r.component for r in found.collect()}
    assert got == {**{i: 3 for i in [3, 9, *range(100, 161)]}, 5: 5, 7: 5}


def test_revisits(spark):
    day = dt.datetime(2026, 1, 1, 12)

    def at(days, hours=0):
        return day + dt.timedelta(days=days, hours=hours)

    full = {"ETag": 'W/"1"', "Content-Type": "text/html", "Date": "1"}
    rows = [
        (1, "http://A.example:80/x#top", at(0), 200, full, "first"),
        (2, "http://a.example/x", at(0, 1), 304, {"etag": '"1"', "date": "2", "content-type": "none"}, None),
        (3, "http://a.example/x", at(5), 304, {}, None),
        (4, "http://a.example/x", at(6), 200, {"ETag": '"2"'}, "second"),
        (5, "http://a.example/x", at(6), 304, {"etag": '"1"'}, None),
        (6, "http://a.example/x", at(-1), 304, {"etag": '"1"'}, None),
        (7, None, at(3), 304, None, None),
        (8, "http://a.example/x", None, 304, None, None),
        (9, None, at(2), 200, full, "no address"),
    ]
    df = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, status int, headers map<string, string>, body string")
    got = {r.capture_id: r for r in resolve_revisits(df).collect()}
    assert {i: (r.outcome, r.original_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "first"),
        3: ("resolved", 1, "first"),
        5: ("changed", 4, None),
        6: ("missing", None, None),
        7: ("missing", None, None),
        8: ("missing", None, None),
    }
    assert got[2].headers == {"etag": '"1"', "content-type": "text/html", "date": "2"}
    assert resolve_revisits(df.limit(0)).count() == 0
