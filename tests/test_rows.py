"""Row numbering, skipping and sorting in an explicit order, whatever the partitioning."""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import functions as F

from tablescope.operators import columns, rows
from tablescope.plans import catalog

from conftest import duck


def test_index_does_not_depend_on_partitioning(spark, sf001):
    df = catalog.catalog(spark, sf001)
    one = rows.with_row_index(df.coalesce(1)).collect()
    seven = rows.with_row_index(df.repartition(7)).collect()
    by_id = attrgetter("id")
    assert [r.id for r in sorted(one, key=by_id)] == list(range(1, len(one) + 1))
    assert [repr(tuple(r)) for r in sorted(one, key=by_id)] == [repr(tuple(r)) for r in sorted(seven, key=by_id)]


def test_index_order_matches_sql(spark, sf001):
    got = [r.star_name for r in catalog.with_row_index(spark, sf001).orderBy("id").collect()]
    want = [r[0] for r in duck(sf001).sql(
        "SELECT star_name FROM star_catalog ORDER BY star_name COLLATE C, spectral_class NULLS FIRST, "
        "mass NULLS FIRST, metallicity NULLS FIRST"
    ).fetchall()]
    assert got == want


def test_drop_first_rows_skips_exactly_n(spark, sf001):
    df = catalog.catalog(spark, sf001)
    n = df.count()
    assert catalog.drop_first_rows(spark, sf001).count() == n - 100
    assert rows.drop_first_rows(df.repartition(5), n + 3).count() == 0


def test_select_sorted_puts_nulls_first_and_nan_last(spark):
    df = spark.createDataFrame(
        [("a", float("nan")), ("b", None), ("c", float("inf")), ("d", -1.0)], "n string, x double"
    )
    got = [r.n for r in rows.select_sorted(df, ["n", "x"], "x").collect()]
    assert got == ["b", "d", "c", "a"]


def test_checked_projection_names_every_bad_column(spark, sf001):
    df = catalog.catalog(spark, sf001)
    try:
        columns.select_checked(df, ["Mass", "mass", "mass", "nope"])
    except ValueError as exc:
        assert "Mass" in str(exc) and "nope" in str(exc) and "mass" in str(exc)
    else:
        raise AssertionError("expected a ValueError")


def test_projection_jobs_keep_types(spark, sf001):
    df = catalog.catalog(spark, sf001)
    assert catalog.prefix_columns(spark, sf001).columns == ["cat_" + c for c in df.columns]
    moved = catalog.move_last_first(spark, sf001)
    assert moved.columns == [df.columns[-1], *df.columns[:-1]]
    assert catalog.select_by_position(spark, sf001).columns == ["distance"]
    measures = catalog.select_measures(spark, sf001)
    assert measures.columns[0] == "star_name" and measures.schema["n_obs"].dataType.typeName() == "double"
    assert "n_obs" not in catalog.select_floating(spark, sf001).columns
    feats = catalog.assemble_features(spark, sf001)
    assert feats.where(F.size("features") != 15).count() == 0


def test_round_columns_half_even_on_decimal_text(spark):
    from tablescope.functions.scalars import round_half_even

    df = spark.createDataFrame([(2.675,), (2.665,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:2] == [2.68, 2.66] and got[2] != got[2] and got[3] is None
