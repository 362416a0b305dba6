from pyspark.sql import functions as F

from tablescope.operators import stats
from tablescope.plans import catalog

from conftest import assert_same_rows, duck


def test_pearson_pairs_matches_sql(spark, sf001):
    got = catalog.pearson_pairs(spark, sf001)
    assert got.columns == ["i", "j", "col_a", "col_b", "r"]
    assert got.count() == 105
    want = duck(sf001).sql(catalog.PEARSON_PAIRS_SQL).fetchall()
    assert_same_rows(got, want, digits=3)


def test_ramps_and_constant_column(spark):
    rows = [(float(i), 7.0 * i, 0.691, float(i % 10)) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    summary = {r.measure: r for r in stats.describe_measures(df, ["a", "b", "c"]).collect()}
    assert abs(summary["a"].stddev - 29.011491976) < 1e-8
    assert abs(summary["b"].stddev - 203.080443831) < 1e-8
    assert summary["c"].stddev == 0.0
    pairs = {(r.col_a, r.col_b): r.r for r in stats.pearson_pairs(df, ["a", "b", "c", "d"]).collect()}
    assert pairs[("a", "b")] == 1.0
    assert all(v != v for k, v in pairs.items() if "c" in k)  # NaN for the constant column


def test_spearman_ties_and_monotone_invariance(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "x double, y double")
    (row,) = stats.spearman_pairs(df, ["x", "y"]).collect()
    assert row.r == 0.949
    moved = df.select(F.exp("x").alias("x"), (F.col("y") ** 3).alias("y"))
    (row2,) = stats.spearman_pairs(moved, ["x", "y"]).collect()
    assert row2.r == row.r


def test_average_ranks_of_rare_and_frequent_values(spark, monkeypatch):
    xs = [0.0, -0.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, -3.0, 8.5]
    df = spark.createDataFrame([(x, float(i)) for i, x in enumerate(xs)], "m0 double, m1 double").repartition(4)
    want = sorted((sum(v < x for v in xs) + (xs.count(x) + 1) / 2, i + 1.0) for i, x in enumerate(xs))
    for share in (stats.FREQUENT_SHARE, 3, 1):  # all broadcast, one value broadcast, none
        monkeypatch.setattr(stats, "FREQUENT_SHARE", share)
        assert sorted(map(tuple, stats.average_ranks(df, 2).collect())) == want


def test_describe_skips_non_finite_values(spark):
    df = spark.createDataFrame(
        [(1.0,), (float("nan"),), (float("inf"),), (None,), (3.0,)], "v double"
    )
    (r,) = stats.describe_measures(df, ["v"]).collect()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (2, 2.0, 1.0, 3.0)
    one = spark.createDataFrame([(5.0,)], "v double")
    (r1,) = stats.describe_measures(one, ["v"]).collect()
    assert r1["stddev"] is None


def test_spearman_matches_average_rank_sql(spark, sf001):
    measures = ["mass", "metallicity", "distance", "vsini"]
    df = catalog.catalog(spark, sf001)
    got = {(r.col_a, r.col_b): r.r for r in stats.spearman_pairs(df, measures).collect()}
    kept = " AND ".join(f"isfinite({m})" for m in measures)
    ranks = ", ".join(f"rank() OVER (ORDER BY {m}) + (count(*) OVER (PARTITION BY {m}) - 1) / 2.0 AS {m}" for m in measures)
    con = duck(sf001)
    for a, b in [("mass", "metallicity"), ("mass", "distance"), ("metallicity", "distance")]:
        (r,) = con.sql(f"WITH k AS (SELECT * FROM star_catalog WHERE {kept}), rk AS (SELECT {ranks} FROM k) "
                       f"SELECT round_even(corr({a}, {b}), 3) FROM rk").fetchall()[0]
        assert abs(got[(a, b)] - r) <= 0.0011
    assert all(v != v for k, v in got.items() if "vsini" in k)


def test_correlation_spanning_tree_is_kruskal(spark, sf001):
    pairs = [r for r in catalog.pearson_pairs(spark, sf001).collect() if r.r == r.r]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    want = []
    for p in sorted(pairs, key=lambda p: (1.0 - abs(p.r), p.i, p.j)):
        a, b = find(p.i), find(p.j)
        if a != b:
            parent[a] = b
            want.append((p.i, p.j))
    got = catalog.correlation_spanning_tree(spark, sf001).collect()
    assert sorted((r.i, r.j) for r in got) == sorted(want)
    assert all(r.col_a != "vsini" and r.col_b != "vsini" for r in got)


def test_profile_writes_summary_and_graph(spark, sf001, tmp_path):
    import glob
    import os
    import xml.etree.ElementTree as ET

    out = str(tmp_path / "profile")
    summary = catalog.catalog_profile(spark, sf001, out_dir=out)
    assert summary.count() == 15
    text = spark.read.option("header", True).option("sep", "\t").csv(f"{out}/summary")
    assert text.count() == 15
    doc = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "pearson_correlation_graph", "part-*"))))
    root = ET.fromstring(doc)
    ns = {"g": "http://gexf.net/1.2"}
    assert len(root.findall(".//g:edge", ns)) == 105 and len(root.findall(".//g:node", ns)) == 15


def test_plot_series_rows_follow_x(spark, sf001, tmp_path):
    out = str(tmp_path / "plot")
    got = catalog.catalog_plot_series(spark, sf001, out_dir=out).orderBy("row_no").collect()
    xs = [r.mass for r in got]
    assert xs == sorted(xs) and [r.row_no for r in got] == list(range(1, len(got) + 1))
    lines = spark.read.text(out).collect()
    assert sum(1 for r in lines if not r.value.startswith("#")) == len(got)
