"""Grid counts against plain counting, on odd rows too."""

from __future__ import annotations

from collections import Counter
from math import floor, isfinite

import pytest

from tablescope.plans import catalog


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_density_plots_match_plain_counting(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    df = catalog.catalog(spark, path)
    names = catalog.catalog_measures(df)
    columns = list(zip(*[[None if v is None or not isfinite(v) else float(v) for v in r] for r in df.select(names).collect()]))
    bins = []
    for values in columns:
        some = [v for v in values if v is not None]
        low, high = min(some), max(some)
        bins.append([None if v is None else 0 if low == high else min(floor((v - low) / (high - low) * 50), 49) for v in values])
    wanted = Counter(
        (i, j, names[i], names[j], x, y)
        for i in range(len(names)) for j in range(i, len(names))
        for x, y in zip(bins[i], bins[j]) if x is not None and y is not None
    )
    got = catalog.catalog_density_plots(spark, path, out_dir=str(tmp_path)).collect()
    assert {tuple(r)[:6]: r["rows"] for r in got} == wanted and len(got) == len(wanted)
    edges = spark.read.text(f"{tmp_path}/edges").where("NOT value LIKE '#%'")
    assert edges.count() == sum(1 if len({*b} - {None}) == 1 else 50 for b in bins)
    assert spark.read.text(f"{tmp_path}/counts").where("NOT value LIKE '#%'").count() == len(got)
