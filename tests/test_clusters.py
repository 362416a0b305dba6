"""k-means: given centres against SQL, fitted models on separated blobs, and job laws."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tablescope.operators import cluster, kmeans
from tablescope.plans import clusters

from conftest import assert_same_rows, duck


def test_given_centres_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(clusters.kmeans_assign(spark, sf001), con.sql(clusters.KMEANS_ASSIGN_SQL).fetchall())
    assert_same_rows(clusters.kmeans_cost(spark, sf001), con.sql(clusters.KMEANS_COST_SQL).fetchall(), 6)
    assert_same_rows(
        clusters.kmeans_cluster_profile(spark, sf001),
        con.sql(clusters.KMEANS_CLUSTER_PROFILE_SQL).fetchall(),
    )


def test_ties_go_to_the_lower_id_and_bad_rows_get_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    got = cluster.assign(df, ["x"], [[0.0], [2.0]]).collect()
    assert (got[0].cluster_id, got[0].sq_dist) == (0, 1.0)
    assert got[1].cluster_id is None and got[2].cluster_id is None


def test_best_of_recovers_separated_blobs(spark):
    rng = random.Random(11)
    centres = [(0.0, 0.0, 0.0), (100.0, 0.0, 0.0), (0.0, 100.0, 50.0)]
    rows = [tuple(c + rng.uniform(-1, 1) for c in centre) for centre in centres for _ in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    found = cluster.fit_best_of(df, ["a", "b", "c"], k=3, max_iter=20, runs=3, seed=5)
    for f, want in zip(found, sorted(centres)):
        assert all(abs(x - y) < 1.0 for x, y in zip(f, want))
    table = cluster.centres_frame(df, ["a", "b", "c"], found).collect()
    assert sorted(r.size for r in table) == [60, 60, 60]
    assert len({r.cost for r in table}) == 1


def test_best_of_job_laws(spark, sf001):
    got = clusters.kmeans_best_of(spark, sf001).collect()
    kept = duck(sf001).sql(
        "SELECT count(*) FROM star_catalog WHERE "
        + " AND ".join(
            f"isfinite({c})" for c in [
                "mass", "metallicity", "logg", "spectral_type", "distance", "temperature", "radius",
                "vsini", "spectral_index_01", "spectral_index_02", "spectral_index_03",
                "spectral_index_04", "spectral_index_05", "spectral_index_06",
            ]
        )
        + " AND n_obs IS NOT NULL"
    ).fetchall()[0][0]
    assert sum(r.size for r in got) == kept
    assert [r.cluster_id for r in got] == list(range(len(got)))
    assert [list(r.center) for r in got] == sorted(list(r.center) for r in got)


def test_catalog_kmeans_assigns_nearest_centre(spark, sf001, tmp_path):
    out = str(tmp_path / "km")
    got = clusters.catalog_kmeans(spark, sf001, out_dir=out)
    centres = spark.read.parquet(f"{out}/centres").orderBy("cluster_id").collect()
    assert [r.cluster_id for r in centres] == [0, 1, 2]
    check = cluster.assign(got.drop("cluster_id"), ["mass", "metallicity"], [r.center for r in centres])
    joined = check.select(F.col("cluster_id").alias("want")).collect()
    assert [r.want for r in joined] == [r.cluster_id for r in got.collect()]
    assert got.select("cluster_id").where("cluster_id IS NOT NULL").distinct().count() == 3
    text = spark.read.option("header", True).csv(f"{out}/assignments")
    assert text.count() == got.count() and "cluster_id" in text.columns


def _pairwise_silhouette(rows, centres):
    """The mean silhouette from all pairs of rows, by squared distances."""
    own = ((rows[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
    away = ((rows[:, None] - rows[None]) ** 2).sum(-1)
    total = 0.0
    for i in range(len(rows)):
        mates = own == own[i]
        others = [away[i, own == c].mean() for c in set(own) - {own[i]}]
        if mates.sum() > 1 and others:
            a, b = away[i, mates].sum() / (mates.sum() - 1), min(others)
            total += (b - a) / max(a, b) if max(a, b) else 0.0
    return total / len(rows)


def test_numbers_of_clusters_are_compared_as_over_all_pairs(spark):
    rng = np.random.default_rng(4)
    groups = [rng.normal(c, 0.4, (40, 2)) for c in ((0, 0), (9, 1), (3, 8))]
    rows = np.concatenate([*groups, [[50.0, 50.0]], [[0.0, 0.0]] * 5])
    table = [(float(a), float(b), 7.0, int(i)) for i, (a, b) in enumerate(rows)] + [(None, 1.0, 7.0, 1), (float("inf"), 1.0, 7.0, 1)]
    df = spark.createDataFrame(table, "a double, b double, same double, i long").repartition(3)
    got = cluster.compare_numbers_of_clusters(df, ["a", "b", "same"], range(2, 11)).collect()
    scaled = np.column_stack([(rows - rows.mean(0)) / rows.std(0, ddof=1), np.zeros(len(rows))])
    assert [r["k"] for r in got] == list(range(2, 11))
    for r in got:
        centres = np.array(r["centers"])
        away = ((scaled[:, None] - centres[None]) ** 2).sum(-1)
        assert len(centres) == r["k"] and r["centers"] == sorted(r["centers"])
        assert abs(away.min(1).sum() - r["cost"]) < 1e-9 * max(1, r["cost"])
        for c in range(len(centres)):
            assert np.abs(scaled[away.argmin(1) == c].mean(0) - centres[c]).max() < 0.01
        assert abs(_pairwise_silhouette(scaled, centres) - r["silhouette"]) < 1e-9
    assert [r["k"] for r in got if r["best"]] == [max(got, key=lambda r: r["silhouette"])["k"]]


def test_restarts_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    features = spark.createDataFrame(rng.normal(size=(500, 2)).tolist(), "f0 double, f1 double")
    passes = []
    measure = kmeans.measure
    monkeypatch.setattr(kmeans, "measure", lambda features, fits: (passes.append(len(fits)), measure(features, fits))[1])
    fits = kmeans.fit_all(features, [4] * 10, 100, 1e-3, 3)
    assert len({round(fit.cost, 6) for fit in fits}) > 1
    assert len(passes) < 60 and passes == sorted(passes, reverse=True)


def test_few_or_no_rows_give_fewer_centres(spark):
    few = spark.createDataFrame([(1.0,), (2.0,), (2.0,)], "x double")
    got = cluster.compare_numbers_of_clusters(few, ["x"], [2, 3]).collect()
    assert [len(r["centers"]) for r in got] == [2, 2]
    none = cluster.compare_numbers_of_clusters(few.where("false"), ["x"], [2]).collect()
    assert (none[0]["centers"], none[0]["cost"], none[0]["silhouette"]) == ([], 0.0, 0.0)
