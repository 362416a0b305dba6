"""k-means jobs over the star catalog: fitting, assignment to given centres, cost and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.scalars import finite_or_null
from tablescope.operators import cluster
from tablescope.plans.catalog import catalog, catalog_measures
from tablescope.session import output_path
from tablescope.sources import delimited

# Centres in (mass, metallicity) used to classify catalog stars into three groups.
GIVEN_CENTRES = [[0.2, -0.3], [0.5, 0.0], [1.2, 0.3]]
GIVEN_COLUMNS = ["mass", "metallicity"]


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with its nearest given centre and the squared distance to it."""
    df = catalog(spark, folder).select("star_name", *GIVEN_COLUMNS)
    return cluster.assign(df, GIVEN_COLUMNS, GIVEN_CENTRES)


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows and their total squared distance to the nearest given centre."""
    return cluster.cost(catalog(spark, folder), GIVEN_COLUMNS, GIVEN_CENTRES)


def kmeans_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean mass, metallicity and temperature per assigned cluster (null: not kept)."""
    df = catalog(spark, folder).select("mass", "metallicity", "temperature")
    assigned = cluster.assign(df, GIVEN_COLUMNS, GIVEN_CENTRES)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(finite_or_null(F.col("mass"))).alias("mean_mass"),
        F.avg(finite_or_null(F.col("metallicity"))).alias("mean_metallicity"),
        F.avg(finite_or_null(F.col("temperature"))).alias("mean_temperature"),
    )


def kmeans_best_of(
    spark: SparkSession,
    folder: str,
    k: int = 2,
    max_iter: int = 10,
    runs: int = 10,
    tol: float = 1e-4,
    seed: int = 1,
) -> DataFrame:
    """Cheapest of ``runs`` k-means models over all 15 measures: centres, sizes and cost."""
    df = catalog(spark, folder)
    measures = catalog_measures(df)
    centres = cluster.fit_best_of(df, measures, k, max_iter, runs, tol, seed)
    return cluster.centres_frame(df, measures, centres)


def catalog_kmeans(
    spark: SparkSession,
    folder: str,
    columns: tuple[str, ...] = ("mass", "metallicity"),
    k: int = 3,
    max_iter: int = 20,
    runs: int = 5,
    tol: float = 1e-4,
    seed: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """The clustering job: best of ``runs`` fits, then every catalog row's cluster.

    Writes the centres with the model's cost as Parquet, and every catalog row with all its
    columns plus ``cluster_id`` as comma-separated text.  Returns name, the two measures and
    the cluster (null for rows not finite in the chosen columns).
    """
    target = out_dir or output_path(spark, "catalog_kmeans")
    df = catalog(spark, folder)
    cols = list(columns)
    centres = cluster.fit_best_of(df, cols, k, max_iter, runs, tol, seed)
    cluster.centres_frame(df, cols, centres).write.mode("overwrite").parquet(f"{target}/centres")
    assigned = cluster.assign(df, cols, centres).drop("sq_dist")
    delimited.write_delimited(assigned, f"{target}/assignments", sep=",", header=True)
    return assigned.select("star_name", *cols, "cluster_id")


def catalog_choose_k(spark: SparkSession, folder: str, least: int = 2, most: int = 10, runs: int = 5, seed: int = 1) -> DataFrame:
    """How many clusters the catalog has: a model over all measures for every number, and how well each separates."""
    df = catalog(spark, folder)
    return cluster.compare_numbers_of_clusters(df, catalog_measures(df), range(least, most + 1), runs, seed=seed)


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

_NEAREST_GIVEN = """
d AS (
  SELECT *, isfinite(mass) AND isfinite(metallicity) AS ok,
    (mass - 0.2) * (mass - 0.2) + (metallicity - (-0.3)) * (metallicity - (-0.3)) AS d0,
    (mass - 0.5) * (mass - 0.5) + (metallicity - 0.0) * (metallicity - 0.0) AS d1,
    (mass - 1.2) * (mass - 1.2) + (metallicity - 0.3) * (metallicity - 0.3) AS d2
  FROM star_catalog
),
a AS (
  SELECT *,
    CASE WHEN coalesce(ok, false) THEN
      CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END END AS cluster_id
  FROM d
)"""

KMEANS_ASSIGN_SQL = f"""
WITH {_NEAREST_GIVEN}
SELECT star_name, mass, metallicity, CAST(cluster_id AS INTEGER) AS cluster_id,
       CASE cluster_id WHEN 0 THEN d0 WHEN 1 THEN d1 WHEN 2 THEN d2 END AS sq_dist
FROM a
"""

KMEANS_COST_SQL = f"""
WITH {_NEAREST_GIVEN}
SELECT count(*) AS rows,
       coalesce(sum(CASE cluster_id WHEN 0 THEN d0 WHEN 1 THEN d1 WHEN 2 THEN d2 END), 0.0) AS cost
FROM a WHERE cluster_id IS NOT NULL
"""

KMEANS_CLUSTER_PROFILE_SQL = f"""
WITH {_NEAREST_GIVEN}
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS rows,
       avg(CASE WHEN isfinite(mass) THEN mass END) AS mean_mass,
       avg(CASE WHEN isfinite(metallicity) THEN metallicity END) AS mean_metallicity,
       avg(CASE WHEN isfinite(temperature) THEN temperature END) AS mean_temperature
FROM a GROUP BY cluster_id
"""
