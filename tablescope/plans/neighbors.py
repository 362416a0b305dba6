"""Neighbour-graph jobs over the sky points and the star catalog.

A sky point takes part when its coords array has exactly three elements, all non-null and
finite.  The neighbour graph links every point to its k nearest others (exact tree search,
see :mod:`tablescope.operators.neighbors`); the graph jobs then reuse the graph operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.scalars import similarity
from tablescope.operators import components, density, graph, neighbors, paths, rows
from tablescope.operators.stats import all_finite
from tablescope.plans.tables import load
from tablescope.session import cut_lineage, output_path
from tablescope.sources import gexf

K = 5


def sky_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sky points as ``(id, p)``."""
    return neighbors.valid_points(load(spark, folder, "sky_points"), "point_id", "coords", 3)


def _knn_edges(spark: SparkSession, folder: str, k: int = K) -> tuple[DataFrame, DataFrame]:
    points = cut_lineage(sky_points(spark, folder))
    return points, cut_lineage(neighbors.knn(points, k))


def _simple_pairs(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.lit(0).cast("bigint").alias("graph_id"),
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
    ).distinct()


def knn_graph(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Exact directed k-nearest-neighbour graph, weighted by similarity 1 / (1 + d)."""
    _, edges = _knn_edges(spark, folder, k)
    return neighbors.with_weight(edges)


def catalog_label_knn(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Every sky point with the k nearest other points of the same star label.

    Labels compare exactly; points without one take no part.
    """
    labelled = load(spark, folder, "sky_points").where("label is not null")
    points = neighbors.valid_points(labelled, "point_id", "coords", 3, "label")
    edges = neighbors.knn(cut_lineage(points), k, group="label")
    return edges.select("src", "dst", "label", "distance", similarity(F.col("distance")).alias("similarity"))


def knn_graph_approx(spark: SparkSession, folder: str, k: int = K, g: int = 3) -> DataFrame:
    """k nearest among points sharing a cell of two offset grids on the first two coordinates."""
    points = cut_lineage(sky_points(spark, folder))
    return neighbors.with_weight(neighbors.knn_approx_cells(points, k, g))


def points_knn_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Approximate 10-nearest-neighbour search: one search round per point, exact distances."""
    points = cut_lineage(sky_points(spark, folder))
    return neighbors.knn(points, k, exact=False)


def sky_clusters(spark: SparkSession, folder: str, radius: float = 20.0, least: int = 5) -> DataFrame:
    """The dense groups among the sky points, whose number need not be known, and the points that stray."""
    found = density.density_clusters(sky_points(spark, folder), radius, least)
    return found.withColumnRenamed("id", "point_id")


def knn_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid point with the smallest point id of its group in the neighbour graph."""
    points, edges = _knn_edges(spark, folder)
    labels = components.connected_components(
        points.select("id"), edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    )
    return labels.select(F.col("id").alias("point_id"), "component")


def knn_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum spanning forest of the undirected neighbour graph, weighted by distance."""
    _, edges = _knn_edges(spark, folder)
    forest = paths.minimum_spanning_forest(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("distance").alias("weight"))
    )
    return forest.select("a", "b", F.col("weight").alias("distance"))


def knn_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Least total distance and fewest hops from the smallest point id along directed edges."""
    points, edges = _knn_edges(spark, folder)
    origin = points.agg(F.min("id").alias("vertex_id"))
    reached = paths.shortest_distances(
        origin, edges.select("src", "dst", F.col("distance").alias("weight")), cut_lineage(neighbors.regions(points))
    )
    return points.select(F.col("id").alias("vertex_id")).join(reached, "vertex_id", "left").select(
        F.col("vertex_id").alias("point_id"), "distance", F.col("hops").cast("int").alias("hops")
    )


def knn_clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles, wedges and global clustering coefficient of the undirected neighbour graph."""
    points, edges = _knn_edges(spark, folder)
    vertices = points.select(F.col("id").alias("vertex_id"), F.lit(0).cast("bigint").alias("graph_id"))
    per_graph = graph.clustering_coefficient(vertices, _simple_pairs(edges))
    return per_graph.select("triangles", "wedges", "coefficient")


# Columns on which catalog stars are placed for the neighbour-graph job.
CATALOG_POSITION = ["mass", "metallicity", "distance"]


def catalog_knn_export(
    spark: SparkSession,
    folder: str,
    k: int = K,
    scale: float = 10.0,
    out_dir: str | None = None,
) -> DataFrame:
    """The neighbour-graph job: each catalog star linked to its k nearest on three measures.

    Exact repeated rows form one point; points are numbered from 0 in ascending (name,
    coordinates) order.  Writes one directed GEXF document with drawn positions equal to
    the coordinates times ``scale``; the scale never changes distances.
    """
    target = out_dir or output_path(spark, "catalog_knn_export")
    df = load(spark, folder, "star_catalog")
    order = ["star_name", *CATALOG_POSITION] + [
        c for c in df.columns if c not in ("star_name", *CATALOG_POSITION)
    ]
    kept = df.where(all_finite(CATALOG_POSITION)).distinct()
    numbered = rows.with_row_index(kept.select(*order), order, offset=0, name="id", first=True)
    points = cut_lineage(
        numbered.select(
            "id", F.col("star_name").alias("name"),
            F.array(*[F.col(c).cast("double") for c in CATALOG_POSITION]).alias("p"),
        )
    )
    edges = neighbors.with_weight(neighbors.knn(points.select("id", "p"), k))
    names_src = points.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    names_dst = points.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    result = cut_lineage(
        edges.join(names_src, "src").join(names_dst, "dst").select(
            "src", "dst", "src_name", "dst_name", "distance", "weight"
        )
    )
    gexf.write_gexf(
        points.select("id", F.col("name").alias("label"), "p"),
        result.select(F.col("src").alias("source"), F.col("dst").alias("target"), F.col("weight").alias("label")),
        target,
        directed=True,
        description=f"{k} nearest neighbours on {', '.join(CATALOG_POSITION)}",
        positions="p",
        scale=scale,
    )
    return result


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

_VALID_SKY_POINTS = """
pts AS (
  SELECT point_id AS id, coords AS p FROM sky_points
  WHERE coords IS NOT NULL AND len(coords) = 3
    AND list_bool_and(list_transform(coords, lambda x: coalesce(isfinite(x), false)))
)"""

_DIST = (
    "sqrt((a.p[1] - b.p[1]) * (a.p[1] - b.p[1]) + (a.p[2] - b.p[2]) * (a.p[2] - b.p[2])"
    " + (a.p[3] - b.p[3]) * (a.p[3] - b.p[3]))"
)

KNN_GRAPH_SQL = f"""
WITH {_VALID_SKY_POINTS},
pairs AS (SELECT a.id AS src, b.id AS dst, {_DIST} AS distance FROM pts a JOIN pts b ON a.id <> b.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS r FROM pairs)
SELECT src, dst, distance, 1.0 / (1.0 + distance) AS weight FROM ranked WHERE r <= 5
"""

LABEL_KNN_SQL = f"""
WITH {_VALID_SKY_POINTS},
labelled AS (SELECT id, p, label FROM pts JOIN sky_points ON id = point_id WHERE label IS NOT NULL),
pairs AS (
  SELECT a.id AS src, b.id AS dst, a.label, {_DIST} AS distance
  FROM labelled a JOIN labelled b ON a.label = b.label AND a.id <> b.id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS r FROM pairs)
SELECT src, dst, label, distance, 1.0 / (1.0 + distance) AS similarity FROM ranked WHERE r <= 2
"""

KNN_GRAPH_APPROX_SQL = f"""
WITH {_VALID_SKY_POINTS},
bounds AS (SELECT min(p[1]) AS lo1, max(p[1]) AS hi1, min(p[2]) AS lo2, max(p[2]) AS hi2 FROM pts),
cells AS (
  SELECT id, p, o,
    CASE WHEN hi1 = lo1 THEN 0 ELSE floor((p[1] - lo1) / (hi1 - lo1) * 2.0 + o) END AS c1,
    CASE WHEN hi2 = lo2 THEN 0 ELSE floor((p[2] - lo2) / (hi2 - lo2) * 2.0 + o) END AS c2
  FROM pts, bounds, (VALUES (0.0), (0.5)) t(o)
),
pairs AS (
  SELECT DISTINCT a.id AS src, b.id AS dst, {_DIST} AS distance
  FROM cells a JOIN cells b ON a.o = b.o AND a.c1 = b.c1 AND a.c2 = b.c2 AND a.id <> b.id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS r FROM pairs)
SELECT src, dst, distance, 1.0 / (1.0 + distance) AS weight FROM ranked WHERE r <= 5
"""

KNN_CLUSTERING_COEFFICIENT_SQL = f"""
WITH RECURSIVE {_VALID_SKY_POINTS},
pairs AS (SELECT a.id AS src, b.id AS dst, {_DIST} AS distance FROM pts a JOIN pts b ON a.id <> b.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS r FROM pairs),
simple AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ranked WHERE r <= 5),
nb AS (SELECT a AS v, b AS n FROM simple UNION ALL SELECT b, a FROM simple),
deg AS (SELECT v, count(*) AS s FROM nb GROUP BY v),
tri AS (
  SELECT count(*) AS t FROM simple x
  JOIN simple y ON y.a = x.a AND y.b > x.b
  JOIN simple z ON z.a = x.b AND z.b = y.b
),
wed AS (SELECT CAST(coalesce(sum(s * (s - 1) / 2), 0) AS BIGINT) AS w FROM deg)
SELECT CAST(tri.t AS BIGINT) AS triangles, wed.w AS wedges,
       CASE WHEN wed.w = 0 THEN 0.0 ELSE 3.0 * tri.t / wed.w END AS coefficient
FROM tri, wed
"""
