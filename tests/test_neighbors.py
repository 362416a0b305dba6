"""Nearest-neighbour search: brute force, SQL, recall and graph laws."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tablescope.operators import neighbors
from tablescope.plans import neighbors as jobs

from conftest import assert_same_rows, duck


def _brute(points, k):
    out = []
    for i, p in points:
        cand = sorted((math.dist(p, q), j) for j, q in points if j != i)
        out += [(i, j, d) for d, j in cand[:k]]
    return out


def test_exact_knn_equals_brute_force_with_copies_and_blobs(spark):
    rng = random.Random(7)
    pts = [(i, [rng.gauss(0, 50), rng.gauss(0, 50), rng.gauss(0, 50)]) for i in range(150)]
    pts += [(1000 + i, [rng.gauss(3, 0.01), rng.gauss(3, 0.01), rng.gauss(3, 0.01)]) for i in range(120)]
    pts += [(2000 + i, [5.0, 5.0, 5.0]) for i in range(12)]  # one location, many ids
    pts += [(3000, [1e4, -1e4, 0.0])]  # a far outlier
    df = spark.createDataFrame(pts, "id BIGINT, p ARRAY<DOUBLE>").repartition(5)
    for k in (1, 5):
        got = neighbors.knn(df, k)
        assert_same_rows(got, _brute(pts, k))


def test_many_leaves_with_a_blob_a_lattice_copies_and_one_point_very_far_away(spark):
    rng = np.random.default_rng(11)
    at = np.concatenate([
        rng.uniform(-500, 500, (2500, 3)), rng.normal(3, 0.01, (1500, 3)), rng.integers(0, 8, (900, 3)) * 10.0,
        np.full((12, 3), 5.0), [[1e12, 0.0, 0.0]],
    ])
    rows = [(i, p, "a" if i % 10 else "b") for i, p in enumerate(at.tolist())]
    df = spark.createDataFrame(rows, "id BIGINT, p ARRAY<DOUBLE>, name STRING").repartition(5)
    tree = neighbors.Tree.fit({0: at}, 64)
    leaf = tree.leaves(at, np.zeros(len(at), int))
    assert len(np.unique(leaf)) > 20 and np.bincount(leaf).max() < 400

    def brute(ids):
        out = []
        for i in ids:
            gap = at[ids] - at[i]
            away = np.sqrt(gap[:, 0] ** 2 + gap[:, 1] ** 2 + gap[:, 2] ** 2)
            nearest = [j for j in np.lexsort((ids, away))[:20] if ids[j] != i][:5]
            out += [(int(i), int(ids[j]), float(away[j])) for j in nearest]
        return out

    every = np.arange(len(at))
    assert_same_rows(neighbors.knn(df.drop("name"), 5), brute(every))
    want = [(*e, "a") for e in brute(every[every % 10 > 0])] + [(*e, "b") for e in brute(every[every % 10 == 0])]
    assert_same_rows(neighbors.knn(df, 5, group="name"), want)


def test_many_small_groups_beside_a_large_one(spark):
    rng = np.random.default_rng(3)
    at = rng.normal(0, 9, (6000, 3)).tolist()
    names = ["large"] * 2400 + [f"small {i // 3}" for i in range(3600)]
    df = spark.createDataFrame(list(zip(range(6000), at, names)), "id BIGINT, p ARRAY<DOUBLE>, name STRING")
    want = []
    for start in range(2400, 6000, 3):
        want += [(*e, names[start]) for e in _brute(list(zip(range(start, start + 3), at[start:start + 3])), 5)]
    got = neighbors.knn(df, 5, group="name")
    assert_same_rows(got.where("name != 'large'"), want)
    assert got.where("name = 'large'").count() == 2400 * 5


def test_tiny_groups_get_n_minus_one_edges(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0])], "id BIGINT, p ARRAY<DOUBLE>")
    assert sorted(tuple(r) for r in neighbors.knn(df, 5).collect()) == [(1, 2, 1.0), (2, 1, 1.0)]


def test_more_than_three_dimensions(spark):
    rng = random.Random(3)
    pts = [(i, [rng.random() for _ in range(5)]) for i in range(80)]
    df = spark.createDataFrame(pts, "id BIGINT, p ARRAY<DOUBLE>")
    assert_same_rows(neighbors.knn(df, 4), _brute(pts, 4))


def test_knn_graph_matches_sql(spark, sf001):
    assert_same_rows(jobs.knn_graph(spark, sf001), duck(sf001).sql(jobs.KNN_GRAPH_SQL).fetchall())


def test_label_knn_matches_sql(spark, sf001):
    got = jobs.catalog_label_knn(spark, sf001)
    assert got.columns == ["src", "dst", "label", "distance", "similarity"]
    assert_same_rows(got, duck(sf001).sql(jobs.LABEL_KNN_SQL).fetchall())


def test_label_knn_with_one_label_on_a_third_of_the_points(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 40}", [rng.gauss(0, 9) for _ in range(3)]) for i in range(300)]
    rows += [(900, "alone", [0.0, 0.0, 0.0]), (901, None, [0.0, 0.0, 0.0]), (902, "hot", None)]
    frame = spark.createDataFrame(rows, "point_id long, label string, coords array<double>")
    frame.write.parquet(str(tmp_path / "sky_points.parquet"))
    want = []
    for label in {r[1] for r in rows} - {None}:
        same = [(i, p) for i, own, p in rows if own == label and p]
        want += [(i, j, label, d, 1 / (1 + d)) for i, j, d in _brute(same, 2)]
    assert_same_rows(jobs.catalog_label_knn(spark, str(tmp_path)), want)


def test_knn_graph_approx_matches_sql(spark, sf001):
    got = jobs.knn_graph_approx(spark, sf001)
    assert_same_rows(got, duck(sf001).sql(jobs.KNN_GRAPH_APPROX_SQL).fetchall())


def test_points_knn_approx_recall(spark, sf001):
    got = jobs.points_knn_approx(spark, sf001).collect()
    exact = jobs.sky_points(spark, sf001)
    truth = neighbors.knn(exact, 10).collect()
    want = {}
    for r in truth:
        want.setdefault(r.src, set()).add(r.dst)
    have = {}
    for r in got:
        have.setdefault(r.src, set()).add(r.dst)
    assert set(have) == set(want)
    assert all(len(have[s]) == len(want[s]) for s in want)
    recall = sum(len(have[s] & want[s]) / len(want[s]) for s in want) / len(want)
    assert recall >= 0.9
    dist = {(r.src, r.dst): r.distance for r in truth}
    for r in got:
        if (r.src, r.dst) in dist:
            assert abs(r.distance - dist[(r.src, r.dst)]) <= 1e-9 * max(1.0, r.distance)


def test_forest_and_components_law(spark, sf001):
    comps = jobs.knn_components(spark, sf001)
    forest = jobs.knn_spanning_forest(spark, sf001)
    points = comps.count()
    groups = comps.select("component").distinct().count()
    assert forest.count() == points - groups
    assert comps.where(F.col("component") > F.col("point_id")).count() == 0


def test_clustering_coefficient_matches_sql(spark, sf001):
    got = jobs.knn_clustering_coefficient(spark, sf001)
    assert_same_rows(got, duck(sf001).sql(jobs.KNN_CLUSTERING_COEFFICIENT_SQL).fetchall())


def test_knn_shortest_paths_origin_and_reach(spark, sf001):
    got = jobs.knn_shortest_paths(spark, sf001)
    first = got.orderBy("point_id").first()
    assert (first.distance, first.hops) == (0.0, 0)
    assert got.where(F.col("distance").isNull() != F.col("hops").isNull()).count() == 0


def test_catalog_knn_export_writes_positions(spark, sf001, tmp_path):
    out = str(tmp_path / "knn")
    got = jobs.catalog_knn_export(spark, sf001, out_dir=out)
    per_src = got.groupBy("src").count().where("count != 5")
    assert per_src.count() == 0
    assert got.where(F.abs(F.col("weight") - 1 / (1 + F.col("distance"))) > 1e-12).count() == 0
    lines = spark.read.text(out).where(F.col("value").contains("viz:position")).count()
    assert lines == got.select("src").distinct().count()
