"""k-means clustering: fitting, nearest-centre assignment and cost.

Fitting advances all runs together (:mod:`tablescope.operators.kmeans`).  Assignment to a known set of centres is a pure column expression: the k
squared distances are computed side by side and ``array_min`` over ``(distance, id)`` structs
picks the nearest, ties to the lower id.  Only the k centres travel, as literals in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.scalars import col
from tablescope.operators import kmeans
from tablescope.operators.columns import check_columns
from tablescope.operators.stats import all_finite

_SPREAD = {"mean": F.avg, "deviation": F.stddev_samp, "low": F.min, "high": F.max}


def kept_rows(columns: Sequence[str]) -> Column:
    """A row takes part when every chosen column is finite."""
    return all_finite(columns)


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """``struct(sq_dist, cluster_id)`` of the nearest centre, ties to the lower id.

    Null when a chosen value is not finite.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    for c in centres:
        if len(c) != len(columns):
            raise ValueError("every centre needs one coordinate per column")
    options = []
    for k, centre in enumerate(centres):
        sq = None
        for name, value in zip(columns, centre):
            diff = col(name).cast("double") - F.lit(float(value))
            sq = diff * diff if sq is None else sq + diff * diff
        options.append(F.struct(sq.alias("sq_dist"), F.lit(k).alias("cluster_id")))
    return F.when(kept_rows(columns), F.array_min(F.array(*options)))


def assign(
    df: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Every input row with ``cluster_id`` and ``sq_dist`` of its nearest centre (null if not kept)."""
    check_columns(df, list(columns))
    best = nearest_centre(columns, centres)
    return df.select(
        "*",
        best["cluster_id"].cast("int").alias("cluster_id"),
        best["sq_dist"].alias("sq_dist"),
    )


def cost(df: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row: kept rows and their summed squared distance to the nearest centre (0 if none)."""
    best = nearest_centre(columns, centres)
    kept = df.where(kept_rows(columns)).select(best["sq_dist"].alias("d"))
    return kept.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("cost"),
    )


def fit_best_of(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    max_iter: int,
    runs: int,
    tol: float = 1e-4,
    seed: int = 1,
) -> list[list[float]]:
    """Centres of the lowest-cost of ``runs`` k-means fits, which advance together.

    A run ends when no centre moves farther than ``tol``, or after ``max_iter`` moves.  Centres are
    returned in ascending lexicographic order of their coordinates, which numbers the clusters.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    check_columns(df, list(columns))
    features = df.where(kept_rows(columns)).select(
        *[col(c).cast("double").alias(f"f{i}") for i, c in enumerate(columns)]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = kmeans.cheapest(kmeans.fit_all(features, [k] * runs, max_iter, tol, seed))[k]
    finally:
        features.unpersist()
    return sorted(best.centres.tolist())


def standardised(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The kept rows' ``columns`` as ``f0``, ``f1``, ...: minus the mean, divided by the sample deviation.

    Columns in which all kept rows are equal become 0.
    """
    check_columns(df, list(columns))
    kept = df.where(kept_rows(columns)).select(*[col(c).cast("double").alias(f"f{i}") for i, c in enumerate(columns)])
    found = kept.agg(*[f(c).alias(f"{n}_{c}") for c in kept.columns for n, f in _SPREAD.items()]).first()
    return kept.select(*[
        ((F.col(c) - found[f"mean_{c}"]) / found[f"deviation_{c}"]).alias(c)
        if found[f"low_{c}"] != found[f"high_{c}"] else F.lit(0.0).alias(c)
        for c in kept.columns
    ])


def compare_numbers_of_clusters(
    df: DataFrame, columns: Sequence[str], ks: Sequence[int], runs: int = 5, max_iter: int = 300, tol: float = 0.005, seed: int = 1
) -> DataFrame:
    """``(k, centers, cost, silhouette, best)``: the cheapest of ``runs`` models for every number of clusters.

    Rows that are finite in all ``columns`` are standardised first, and centres are in those units,
    in ascending lexicographic order.  ``silhouette`` is the mean over rows by squared distances;
    ``best`` marks its highest value, ties going to the smaller ``k``.  With fewer different rows than
    ``k`` there are fewer centres, without rows none.
    """
    features = standardised(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = kmeans.cheapest(kmeans.fit_all(features, [k for k in ks for _ in range(runs)], max_iter, tol, seed))
        scores = kmeans.silhouettes(features, [fits[k] for k in ks])
    finally:
        features.unpersist()
    top = min(range(len(ks)), key=lambda i: (-scores[i], ks[i]))
    rows = [
        (k, sorted(fits[k].centres.tolist()), float(fits[k].cost), float(scores[i]), i == top) for i, k in enumerate(ks)
    ]
    return df.sparkSession.createDataFrame(
        rows, "k int, centers array<array<double>>, cost double, silhouette double, best boolean"
    )


def centres_frame(df: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Per cluster: id, centre, kept rows assigned to it and the model's total cost."""
    spark = df.sparkSession
    assigned = assign(df.select(*[col(c) for c in columns]), columns, centres).where(
        F.col("cluster_id").isNotNull()
    )
    sizes = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_dist").alias("part")
    )
    table = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)],
        "cluster_id INT, center ARRAY<DOUBLE>",
    )
    # The k rows of the centre table share one total; a window over them stays tiny.
    everything = Window.partitionBy()
    return table.join(sizes, "cluster_id", "left").select(
        "cluster_id",
        "center",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.sum("part").over(everything), F.lit(0.0)).alias("cost"),
    )
