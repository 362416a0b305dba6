"""Graph jobs against SQL where it can state the answer, and against plain Python solvers."""

from __future__ import annotations

import glob
import heapq
import os
import random
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablescope.operators import components, paths
from tablescope.plans import graphs

from conftest import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module")
def valid_edges(sf001):
    return duck(sf001).sql(graphs.VALID_EDGES_SQL).fetchall()


@pytest.fixture(scope="module")
def vertex_rows(sf001):
    return duck(sf001).sql("SELECT vertex_id, graph_id, label FROM graph_vertices").fetchall()


def _usable(edges):
    return [e for e in edges if e[3] is not None and e[3] == e[3] and e[3] >= 0]


@pytest.mark.parametrize(
    "job, sql",
    [
        ("drop_isolated", graphs.DROP_ISOLATED_SQL),
        ("neighbor_counts", graphs.NEIGHBOR_COUNTS_SQL),
        ("triangle_counts", graphs.TRIANGLE_COUNTS_SQL),
        ("clustering_coefficient", graphs.CLUSTERING_COEFFICIENT_SQL),
        ("connected_components", graphs.CONNECTED_COMPONENTS_SQL),
    ],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(getattr(graphs, job)(spark, sf001), duck(sf001).sql(sql).fetchall())


@pytest.fixture
def shuffle_joins(spark):
    """Plans are final before they run, and no table is small enough to be broadcast."""
    confs = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in confs.items():
        spark.conf.set(name, value)
    yield
    for name in confs:
        spark.conf.unset(name)


@pytest.mark.parametrize("job", ["triangle_counts", "clustering_coefficient"])
def test_linked_pairs_are_found_once(spark, sf0001, shuffle_joins, job):
    plan = getattr(graphs, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<graph_id:bigint,src:bigint,dst:bigint>") == 1


def test_clustering_with_odd_edges(spark, tmp_path):
    vertices = [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 3), (7, 3), (8, None)]
    edges = [(1, 1, 2), (1, 2, 1), (1, 1, 2), (1, 2, 3), (1, 3, 1), (1, 3, 4), (1, 4, 4), (1, 4, None), (1, None, 1),
             (1, None, None), (1, 4, 5), (3, 6, 7), (3, 6, 9), (None, 1, 4), (None, 8, 8)]
    spark.createDataFrame(vertices, "vertex_id long, graph_id long").write.parquet(f"{tmp_path}/graph_vertices.parquet")
    spark.createDataFrame(edges, "graph_id long, src long, dst long").write.parquet(f"{tmp_path}/graph_edges.parquet")
    got = {r.graph_id: tuple(r)[1:] for r in graphs.clustering_coefficient(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 5, 0.6), 2: (0, 0, 0.0), 3: (0, 0, 0.0), None: (0, 0, 0.0)}


def test_build_graph_quarantines_undeclared_ends(spark, sf001, tmp_path, valid_edges):
    out = str(tmp_path / "graph")
    got = graphs.build_graph(spark, sf001, out_dir=out)
    assert_same_rows(got, valid_edges)
    bad = spark.read.parquet(f"{out}/quarantine")
    total = duck(sf001).sql("SELECT count(*) FROM graph_edges").fetchall()[0][0]
    assert bad.count() + got.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def _kruskal(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    best = {}
    for _, s, d, w, _ in edges:
        if s == d:
            continue
        a, b = min(s, d), max(s, d)
        if (a, b) not in best or w < best[(a, b)]:
            best[(a, b)] = w
    kept = []
    for (a, b), w in sorted(best.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            kept.append((a, b, w))
    return kept


def test_minimum_spanning_forest_equals_kruskal(spark, sf001, valid_edges, vertex_rows):
    owner = {v: g for v, g, _ in vertex_rows}
    want = [(owner[a], a, b, w) for a, b, w in _kruskal(owner, _usable(valid_edges))]
    got = graphs.minimum_spanning_forest(spark, sf001)
    assert_same_rows(got, want)


def _dijkstra(origin, adj):
    best = {origin: (0.0, 0, ())}
    heap = [(0.0, 0, (), origin)]
    while heap:
        d, h, p, v = heapq.heappop(heap)
        if best.get(v) != (d, h, p):
            continue
        for n, w in adj[v]:
            cand = (d + w, h + 1, p + (v,))
            if n not in best or cand < best[n]:
                best[n] = cand
                heapq.heappush(heap, (*cand, n))
    return best


def test_shortest_paths_equal_dijkstra(spark, sf001, valid_edges, vertex_rows):
    adj = defaultdict(list)
    for g, s, d, w, _ in _usable(valid_edges):
        adj[s].append((d, float(w)))
    origins = {}
    for v, g, _ in vertex_rows:
        origins[g] = min(origins.get(g, v), v)
    want = []
    reached = {}
    for g, o in origins.items():
        reached.update(_dijkstra(o, adj))
    for v, g, _ in vertex_rows:
        if v in reached:
            d, h, p = reached[v]
            want.append((g, v, d, h, list(p)))
        else:
            want.append((g, v, None, None, None))
    assert_same_rows(graphs.shortest_paths(spark, sf001), want)


def test_shortest_paths_on_a_long_chain(spark):
    n = 40
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(n)], "src BIGINT, dst BIGINT, weight DOUBLE")
    origins = spark.createDataFrame([(0,)], "vertex_id BIGINT")
    got = {r.vertex_id: (r.distance, r.hops) for r in paths.shortest_paths(origins, edges).collect()}
    assert got[n] == (float(n), n) and len(got) == n + 1


def _greedy(origin, graph_edges):
    adj = defaultdict(dict)
    for s, d, w in graph_edges:
        if s == d:
            continue
        for a, b in ((s, d), (d, s)):
            adj[a][b] = min(w, adj[a].get(b, float("inf")))
    seen, cur, steps = {origin}, origin, []
    while True:
        options = sorted((w, n) for n, w in adj[cur].items() if n not in seen)
        if not options:
            return steps
        w, n = options[0]
        steps.append((cur, n, w))
        seen.add(n)
        cur = n


def test_greedy_walks_equal_python_walk(spark, sf001, valid_edges, vertex_rows):
    per_graph = defaultdict(list)
    for g, s, d, w, _ in _usable(valid_edges):
        per_graph[g].append((s, d, float(w)))
    origins = {}
    for v, g, _ in vertex_rows:
        origins[g] = min(origins.get(g, v), v)
    want = []
    for g, o in origins.items():
        for i, (s, d, w) in enumerate(_greedy(o, per_graph[g]), start=1):
            want.append((g, o, i, s, d, w))
    assert_same_rows(graphs.greedy_walks(spark, sf001), want)


def test_component_sizes_add_up(spark, sf001, valid_edges):
    got = graphs.graph_component_sizes(spark, sf001).collect()
    counts = duck(sf001).sql("SELECT count(*) FROM graph_vertices").fetchall()[0][0]
    assert sum(r.vertices for r in got) == counts
    assert sum(r.edges for r in got) == len(valid_edges)


def test_merge_graphs_numbers_labels_in_order(spark, sf001, tmp_path, valid_edges, vertex_rows):
    out = str(tmp_path / "merged")
    got = graphs.merge_graphs(spark, sf001, out_dir=out)
    labels = sorted({lab for _, _, lab in vertex_rows if lab is not None})
    ids = {lab: i for i, lab in enumerate(labels)}
    label_of = {v: lab for v, _, lab in vertex_rows}
    want = [
        (g, ids[label_of[s]], ids[label_of[d]], label_of[s], label_of[d], rel)
        for g, s, d, _, rel in valid_edges
        if label_of[s] is not None and label_of[d] is not None
    ]
    assert_same_rows(got, want)
    merged = {r.label: r.id for r in spark.read.parquet(f"{out}/vertices").collect()}
    assert merged == ids


def test_export_graph_is_one_well_formed_document(spark, sf001, tmp_path, valid_edges, vertex_rows):
    out = str(tmp_path / "gexf")
    got = graphs.export_graph(spark, sf001, out_dir=out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    root = ET.fromstring(text.encode("utf-8"))
    ns = {"g": "http://gexf.net/1.2"}
    nodes = root.findall(".//g:node", ns)
    edges = root.findall(".//g:edge", ns)
    assert root.find("g:graph", ns).get("defaultedgetype") == "directed"
    assert len(nodes) == len(vertex_rows) and len(edges) == len(valid_edges)
    labels = {int(n.get("id")): n.get("label") for n in nodes}
    assert labels == {v: (lab if lab is not None else "") for v, _, lab in vertex_rows}
    parsed = got.where("kind = 'node'").select("id", "label").collect()
    assert {r.id: r.label for r in parsed} == labels


def test_components_are_the_same_with_and_without_rounds(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(n, n + 1) for n in range(400, 480)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    vertices = spark.range(500)
    rounds = components.connected_components(vertices, edges, few_edges=0)
    assert sorted(rounds.collect()) == sorted(components.connected_components(vertices, edges).collect())
    smallest = {n: n for n in range(500)}
    while any(smallest[a] != smallest[b] for a, b in pairs):
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert {r["id"]: r["component"] for r in rounds.collect()} == smallest


def test_shortest_distances_over_borders_equal_shortest_paths(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60), float(rng.randrange(4))) for _ in range(170)]
    edges += [(i, i + 1, 1.0) for i in range(100, 180)] + [(5, 100, 0.0)]
    links = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, weight DOUBLE")
    origin = spark.createDataFrame([(edges[0][0],)], "vertex_id BIGINT")
    ids = [(i, i % 3 if i < 60 else i // 20) for i in range(181)]
    want = rows_of(tuple(r) for r in paths.shortest_paths(origin, links).select("vertex_id", "distance", "hops").collect())
    got = paths.shortest_distances(origin, links, spark.createDataFrame(ids, "id BIGINT, region BIGINT"))
    assert rows_of(tuple(r) for r in got.collect()) == want


def test_a_long_chain_takes_as_many_rounds_as_it_crosses_borders(spark):
    links = spark.range(300).selectExpr("id AS src", "id + 1 AS dst", "1.0D AS weight")
    regions = spark.range(301).selectExpr("id", "id DIV 101 AS region")
    got = paths.shortest_distances(spark.range(1).toDF("vertex_id"), links, regions, max_rounds=4)
    assert got.where("distance = vertex_id AND hops = vertex_id").count() == 301


def test_spanning_forest_is_the_same_with_and_without_a_last_task(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(90), rng.randrange(90), float(rng.randrange(5))) for _ in range(200)]
    frame = spark.createDataFrame(edges, "a BIGINT, b BIGINT, weight DOUBLE")
    want = rows_of(tuple(r) for r in paths.minimum_spanning_forest(frame, few_edges=0).collect())
    for few in (60, 1000):
        assert rows_of(tuple(r) for r in paths.minimum_spanning_forest(frame, few_edges=few).collect()) == want


def _plans_written(monkeypatch, module):
    """The plans of all tables that an operator writes on its way."""
    plans = []
    for name in ("cut_lineage", "cut_lineage_counting"):
        def write(df, *more, _write=getattr(module, name)):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return _write(df, *more)

        monkeypatch.setattr(module, name, write)
    return plans


def test_components_never_pass_through_the_driver(spark, monkeypatch):
    plans = _plans_written(monkeypatch, components)
    vertices = spark.range(30)
    pairs = vertices.where("id % 10 > 0").select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    for few in (0, 100):
        got = components.connected_components(vertices, pairs, few_edges=few).collect()
        assert sorted(map(tuple, got)) == [(i, i - i % 10) for i in range(30)]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_shortest_paths_broadcast_only_few_vertices(spark, monkeypatch):
    monkeypatch.setattr(paths, "FEW_VERTICES", 2)
    plans = _plans_written(monkeypatch, paths)
    rows = [(0, i, 1.0) for i in range(1, 5)] + [(i, 9, float(i)) for i in range(1, 5)]
    edges = spark.createDataFrame(rows, "src BIGINT, dst BIGINT, weight DOUBLE")
    got = paths.shortest_paths(spark.createDataFrame([(0,)], "vertex_id BIGINT"), edges)
    assert {r["vertex_id"]: (r["distance"], r["path"]) for r in got.collect()} == {
        0: (0.0, []), **{i: (1.0, [0]) for i in range(1, 5)}, 9: (2.0, [0, 1])
    }
    # The origin and the last vertex are few, the four in between are not.
    assert ["Broadcast" in p for p in plans if "Join" in p] == [True, False, True]
