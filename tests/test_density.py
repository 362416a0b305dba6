"""Density clustering against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablescope.operators import density
from tablescope.plans import neighbors as jobs


def all_pairs(points, radius, least):
    """Kind and cluster of every point, from the full table of distances."""
    ids = np.array([i for i, _ in points])
    p = np.array([p for _, p in points], float)
    away = np.sqrt(((p[:, None] - p[None]) ** 2).sum(-1))
    close = away <= radius
    core = close.sum(1) >= least
    label = np.where(core, ids, np.iinfo(np.int64).max)
    linked = close & core[:, None] & core[None]
    while True:
        lower = np.where(core, np.where(linked, label[None], np.iinfo(np.int64).max).min(1), label)
        if (lower == label).all():
            break
        label = lower
    out = []
    for i in range(len(ids)):
        if core[i]:
            out.append((int(ids[i]), "core", int(label[i])))
            continue
        near = min(((away[i, j], ids[j], label[j]) for j in np.flatnonzero(close[i] & core)), default=None)
        out.append((int(ids[i]), "border", int(near[2])) if near else (int(ids[i]), "noise", None))
    return sorted(out)


@pytest.fixture(scope="module")
def crowded():
    """A dense blob, many points at one place, a chain, a grid whose steps equal the radius, far strays."""
    rng = random.Random(2)
    places = [[rng.gauss(0, 3) for _ in range(3)] for _ in range(300)]
    places += [[14.0, 0.0, 0.0]] * 80
    places += [[rng.uniform(-60, 60) for _ in range(3)] for _ in range(400)]
    places += [[100.0 + 2.5 * i, 0.0, 0.0] for i in range(40)]
    places += [[-200.0 + 5 * i, 5.0 * j, 0.0] for i in range(6) for j in range(6)]
    places += [[1e12, 0.0, 0.0], [-1e12, 5.0, 1e9]]
    ids = rng.sample(range(10_000), len(places))
    return list(zip(ids, places, strict=True))


@pytest.mark.parametrize(
    ("radius", "least", "few"), [(5.0, 5, density.FEW_PAIRS), (5.0, 1, 2), (12.0, 30, 2), (0.5, 3, density.FEW_PAIRS)]
)
def test_clusters_equal_all_pairs(spark, crowded, monkeypatch, radius, least, few):
    monkeypatch.setattr(density, "FEW_PAIRS", few)
    table = spark.createDataFrame(crowded, "id long, p array<double>").repartition(4)
    got = density.density_clusters(table, radius, least).collect()
    assert sorted(map(tuple, got)) == all_pairs(crowded, radius, least)


def test_no_points_and_bad_settings(spark):
    nothing = spark.createDataFrame([], "id long, p array<double>")
    assert density.density_clusters(nothing, 1.0, 5).count() == 0
    with pytest.raises(ValueError, match="radius"):
        density.density_clusters(nothing, 0.0, 5)


def test_sky_clusters_over_the_whole_table(spark, sf001):
    points = [(r["id"], list(r["p"])) for r in jobs.sky_points(spark, sf001).collect()]
    got = jobs.sky_clusters(spark, sf001)
    assert got.columns == ["point_id", "kind", "cluster"]
    assert sorted(map(tuple, got.collect())) == all_pairs(points, 20.0, 5)


def test_near_cells_meet_once_and_few_copies_are_made(spark):
    rng = random.Random(5)
    cells = sorted({tuple(rng.randrange(-7, 8) for _ in range(3)) for _ in range(300)} | {(2**60, 0, -(2**60))})
    table = spark.createDataFrame([(list(c),) for c in cells], "cell array<long>")
    met = density._with_near_cells(table.withColumnRenamed("cell", "own"), "own", table, 3)
    found = [(tuple(r["own"]), tuple(r["cell"])) for r in met.collect()]
    assert len(found) == len(set(found))
    near = {(a, b) for a in cells for b in cells if max(abs(x - y) for x, y in zip(a, b, strict=True)) <= 2}
    assert near <= set(found)
    # Far apart, a cell only meets itself, however many blocks it was copied to.
    assert [b for a, b in found if a[0] == 2**60] == [(2**60, 0, -(2**60))]
