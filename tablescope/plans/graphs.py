"""Jobs over the weighted graph tables: many graphs side by side, told apart by graph_id.

An edge is valid when both ends are vertices declared in the edge's own graph; weighted
jobs also need a weight that is present, not NaN and not negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import components, graph, paths
from tablescope.plans.tables import load
from tablescope.session import output_path, shuffled
from tablescope.sources import gexf


def graph_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, folder, "graph_vertices"), load(spark, folder, "graph_edges")


def build_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid edge rows (repeats, parallel edges and odd weights kept).

    Writes the vertex table, the valid edges and the quarantined edge rows with their reason
    under ``out_dir`` and returns the valid edges read back.
    """
    target = out_dir or output_path(spark, "build_graph")
    vertices, edges = graph_tables(spark, folder)
    valid, refused = graph.build_graph(vertices, edges)
    vertices.write.mode("overwrite").parquet(f"{target}/vertices")
    valid.write.mode("overwrite").parquet(f"{target}/edges")
    refused.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/edges").select("graph_id", "src", "dst", "weight", "relation")


def drop_isolated(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices touched by at least one edge row of their graph."""
    vertices, edges = graph_tables(spark, folder)
    return graph.drop_isolated(vertices, edges).select("vertex_id", "graph_id", "label")


def _simple(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    vertices, edges = graph_tables(spark, folder)
    return vertices, graph.simple_undirected(graph.valid_edges(vertices, edges))


def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbours and wedges of every declared vertex."""
    vertices, pairs = _simple(spark, folder)
    return graph.neighbor_counts(vertices, pairs)


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through every declared vertex."""
    vertices, pairs = _simple(spark, folder)
    return graph.triangle_counts(vertices, pairs)


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles, wedges and the global clustering coefficient of every graph."""
    vertices, pairs = _simple(spark, folder)
    return graph.clustering_coefficient(vertices, pairs)


def _components(vertices: DataFrame, valid: DataFrame) -> DataFrame:
    labels = components.connected_components(
        vertices.select(F.col("vertex_id").alias("id")),
        valid.select(F.col("src").alias("a"), F.col("dst").alias("b")),
    )
    return vertices.select("vertex_id", "graph_id").join(
        shuffled(labels.withColumnRenamed("id", "vertex_id")), "vertex_id"
    )


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared vertex with the smallest vertex id of its undirected component."""
    vertices, edges = graph_tables(spark, folder)
    return _components(vertices, graph.valid_edges(vertices, edges)).select(
        "vertex_id", "graph_id", "component"
    )


def graph_component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices and valid edge rows (repeats and self-loops counted) of every component."""
    vertices, edges = graph_tables(spark, folder)
    valid = graph.valid_edges(vertices, edges)
    comps = _components(vertices, valid)
    return graph.component_sizes(comps, valid)


def merge_graphs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All graphs merged by vertex label; writes the merged vertex table ``(id, label)``."""
    target = out_dir or output_path(spark, "merge_graphs")
    vertices, edges = graph_tables(spark, folder)
    merged, remapped = graph.merge_graphs(vertices, graph.valid_edges(vertices, edges))
    merged.write.mode("overwrite").parquet(f"{target}/vertices")
    return remapped


def export_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All graphs as one directed GEXF document; returns its elements parsed back."""
    target = out_dir or output_path(spark, "export_graph")
    vertices, edges = graph_tables(spark, folder)
    valid = graph.valid_edges(vertices, edges)
    gexf.write_gexf(
        vertices.select(F.col("vertex_id").alias("id"), "label"),
        valid.select(F.col("src").alias("source"), F.col("dst").alias("target"),
                     F.col("weight").alias("label")),
        target,
        directed=True,
        description="weighted graphs",
    )
    return gexf.read_gexf_elements(spark, target)


def _weighted(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    vertices, edges = graph_tables(spark, folder)
    return vertices, graph.usable_weighted(graph.valid_edges(vertices, edges))


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Directed shortest distances, hops and paths from each graph's smallest vertex id."""
    vertices, usable = _weighted(spark, folder)
    origins = graph.first_vertex(vertices).select(F.col("origin").alias("vertex_id"))
    reached = paths.shortest_paths(origins, usable)
    return vertices.select("graph_id", "vertex_id").join(shuffled(reached), "vertex_id", "left").select(
        "graph_id", "vertex_id", "distance", F.col("hops").cast("int").alias("hops"), "path"
    )


def minimum_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph, the lightest edge set connecting what can be connected, direction ignored."""
    vertices, usable = _weighted(spark, folder)
    undirected = usable.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight"
    )
    forest = paths.minimum_spanning_forest(undirected)
    owner = vertices.select(F.col("vertex_id").alias("a"), "graph_id")
    return forest.join(shuffled(owner), "a").select("graph_id", "a", "b", "weight")


def greedy_walks(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy lightest-edge walk from each graph's smallest vertex id until stuck."""
    vertices, usable = _weighted(spark, folder)
    return paths.greedy_walks(graph.first_vertex(vertices), usable)


# ---------------------------------------------------------------- the same results as SQL (DuckDB), for tests

VALID_EDGES_SQL = """
SELECT e.graph_id, e.src, e.dst, e.weight, e.relation
FROM graph_edges e
JOIN graph_vertices s ON s.vertex_id = e.src AND s.graph_id = e.graph_id
JOIN graph_vertices d ON d.vertex_id = e.dst AND d.graph_id = e.graph_id
"""

_SIMPLE = f"""
simple AS (
  SELECT DISTINCT graph_id, least(src, dst) AS a, greatest(src, dst) AS b
  FROM ({VALID_EDGES_SQL}) v WHERE src <> dst
),
nb AS (SELECT a AS v, b AS n FROM simple UNION ALL SELECT b, a FROM simple)
"""

DROP_ISOLATED_SQL = """
SELECT v.vertex_id, v.graph_id, v.label FROM graph_vertices v
WHERE EXISTS (SELECT 1 FROM graph_edges e WHERE e.graph_id = v.graph_id
              AND (e.src = v.vertex_id OR e.dst = v.vertex_id))
"""

NEIGHBOR_COUNTS_SQL = f"""
WITH {_SIMPLE}, deg AS (SELECT v, count(*) AS s FROM nb GROUP BY v)
SELECT g.vertex_id, g.graph_id, coalesce(deg.s, 0) AS neighbors,
       CAST(coalesce(deg.s, 0) * (coalesce(deg.s, 0) - 1) / 2 AS BIGINT) AS wedges
FROM graph_vertices g LEFT JOIN deg ON deg.v = g.vertex_id
"""

TRIANGLE_COUNTS_SQL = f"""
WITH {_SIMPLE},
tri AS (
  SELECT x.a AS u, x.b AS v, y.b AS w FROM simple x
  JOIN simple y ON y.a = x.a AND y.b > x.b
  JOIN simple z ON z.a = x.b AND z.b = y.b
),
per AS (SELECT unnest([u, v, w]) AS vid FROM tri)
SELECT g.vertex_id, g.graph_id, CAST(count(per.vid) AS BIGINT) AS triangles
FROM graph_vertices g LEFT JOIN per ON per.vid = g.vertex_id
GROUP BY g.vertex_id, g.graph_id
"""

CLUSTERING_COEFFICIENT_SQL = f"""
WITH {_SIMPLE},
tri AS (
  SELECT x.graph_id, count(*) AS t FROM simple x
  JOIN simple y ON y.a = x.a AND y.b > x.b
  JOIN simple z ON z.a = x.b AND z.b = y.b
  GROUP BY x.graph_id
),
deg AS (SELECT v, count(*) AS s FROM nb GROUP BY v),
wed AS (
  SELECT g.graph_id, CAST(sum(coalesce(deg.s, 0) * (coalesce(deg.s, 0) - 1) / 2) AS BIGINT) AS w
  FROM graph_vertices g LEFT JOIN deg ON deg.v = g.vertex_id GROUP BY g.graph_id
)
SELECT wed.graph_id, CAST(coalesce(tri.t, 0) AS BIGINT) AS triangles, wed.w AS wedges,
       CASE WHEN wed.w = 0 THEN 0.0 ELSE 3.0 * coalesce(tri.t, 0) / wed.w END AS coefficient
FROM wed LEFT JOIN tri ON tri.graph_id = wed.graph_id
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_SIMPLE},
reach(vertex_id, r) AS (
  SELECT vertex_id, vertex_id FROM graph_vertices
  UNION
  SELECT reach.vertex_id, nb.n FROM reach JOIN nb ON nb.v = reach.r
)
SELECT g.vertex_id, g.graph_id, min(reach.r) AS component
FROM graph_vertices g JOIN reach ON reach.vertex_id = g.vertex_id
GROUP BY g.vertex_id, g.graph_id
"""

GRAPH_COMPONENT_SIZES_SQL = f"""
WITH cc AS ({CONNECTED_COMPONENTS_SQL}),
v AS (SELECT graph_id, component, count(*) AS vertices FROM cc GROUP BY graph_id, component),
e AS (
  SELECT cc.component, count(*) AS edges
  FROM ({VALID_EDGES_SQL}) ve JOIN cc ON cc.vertex_id = ve.src
  GROUP BY cc.component
)
SELECT v.graph_id, v.component, v.vertices, CAST(coalesce(e.edges, 0) AS BIGINT) AS edges
FROM v LEFT JOIN e ON e.component = v.component
"""

MERGE_GRAPHS_SQL = f"""
WITH labels AS (
  SELECT label, row_number() OVER (ORDER BY label) - 1 AS id
  FROM (SELECT DISTINCT label FROM graph_vertices WHERE label IS NOT NULL)
),
ve AS ({VALID_EDGES_SQL})
SELECT ve.graph_id, ls.id AS src, ld.id AS dst, s.label AS src_label, d.label AS dst_label,
       ve.relation
FROM ve
JOIN graph_vertices s ON s.vertex_id = ve.src
JOIN graph_vertices d ON d.vertex_id = ve.dst
JOIN labels ls ON ls.label = s.label
JOIN labels ld ON ld.label = d.label
"""
