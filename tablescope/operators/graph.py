"""Property graphs as two DataFrames and the graph operators that need no iteration.

A graph is ``vertices(vertex_id, graph_id, label, ...)`` and ``edges(graph_id, src, dst, ...)``;
many graphs live side by side, told apart by ``graph_id``.  Joins are keyed on vertex ids,
so a hub vertex is a hot key only on the edge side, where partial aggregation and adaptive
skew-join splitting keep it from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.rows import with_row_index
from tablescope.session import shuffled


def tag_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with ``src_ok`` / ``dst_ok``: is that end declared as a vertex of the edge's graph?"""
    declared = vertices.select("vertex_id", "graph_id")
    src = declared.select(
        F.col("vertex_id").alias("src"), "graph_id", F.lit(True).alias("src_ok")
    )
    dst = declared.select(
        F.col("vertex_id").alias("dst"), "graph_id", F.lit(True).alias("dst_ok")
    )
    tagged = edges.join(src, ["graph_id", "src"], "left").join(dst, ["graph_id", "dst"], "left")
    return tagged.select(
        *[F.col(c) for c in edges.columns],
        F.coalesce("src_ok", F.lit(False)).alias("src_ok"),
        F.coalesce("dst_ok", F.lit(False)).alias("dst_ok"),
    )


def valid_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge rows whose both ends are vertices declared in the edge's graph; repeats kept."""
    declared = vertices.select("vertex_id", "graph_id")
    by_src = declared.select(F.col("vertex_id").alias("src"), "graph_id")
    by_dst = declared.select(F.col("vertex_id").alias("dst"), "graph_id")
    return edges.join(shuffled(by_src), ["graph_id", "src"], "left_semi").join(
        shuffled(by_dst), ["graph_id", "dst"], "left_semi"
    ).select(*edges.columns)


def build_graph(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edge rows into valid edges and quarantined rows with the reason they were refused."""
    tagged = tag_edges(vertices, edges)
    valid = tagged.where("src_ok AND dst_ok").select(*edges.columns)
    reason = (
        F.when(~F.col("src_ok") & ~F.col("dst_ok"), F.lit("undeclared src and dst"))
        .when(~F.col("src_ok"), F.lit("undeclared src"))
        .otherwise(F.lit("undeclared dst"))
    )
    refused = tagged.where("NOT (src_ok AND dst_ok)").select(
        *edges.columns, reason.alias("reason")
    )
    return valid, refused


def usable_weighted(edges: DataFrame) -> DataFrame:
    """Edges usable for weighted work: weight present, not NaN and not negative."""
    w = F.col("weight")
    return edges.where(w.isNotNull() & ~F.isnan(w) & (w >= 0))


def simple_undirected(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: one ``(graph_id, a, b)`` row per linked pair, a < b.

    Different ids are never null, but joins on ``a`` or ``b`` would each filter nulls before the
    shuffle of the pairs; stated here, all uses of the pairs share that shuffle.
    """
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            "graph_id",
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .distinct()
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """``(graph_id, v, n)`` for each end v of each pair and its neighbour n."""
    return pairs.select("graph_id", F.col("a").alias("v"), F.col("b").alias("n")).unionByName(
        pairs.select("graph_id", F.col("b").alias("v"), F.col("a").alias("n"))
    )


def neighbor_counts(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct neighbours and wedges s(s-1)/2 of every vertex (0 for an isolated one)."""
    degree = both_directions(pairs).groupBy("v").agg(F.count(F.lit(1)).alias("neighbors"))
    counted = vertices.select("vertex_id", "graph_id").join(
        degree.withColumnRenamed("v", "vertex_id"), "vertex_id", "left"
    )
    s = F.coalesce(F.col("neighbors"), F.lit(0)).cast("bigint")
    return counted.select(
        "vertex_id", "graph_id", s.alias("neighbors"), F.shiftright(s * (s - 1), 1).alias("wedges")
    )


def triangles(pairs: DataFrame) -> DataFrame:
    """Every triangle once, as ``(graph_id, u, v, w)``.

    Edges are oriented from the lower to the higher (degree, id), so a vertex's out-degree is
    at most sqrt(2m); the wedge self-join on the low end therefore stays near-linear even
    around hub vertices, and a semi join closes the wedges into triangles.
    """
    degree = both_directions(pairs).groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    ends = pairs.join(degree.select(F.col("v").alias("a"), F.col("d").alias("da")), "a").join(
        degree.select(F.col("v").alias("b"), F.col("d").alias("db")), "b"
    )
    rank_a = F.struct(F.col("da").alias("d"), F.col("a").alias("v"))
    rank_b = F.struct(F.col("db").alias("d"), F.col("b").alias("v"))
    a_first = rank_a < rank_b
    oriented = ends.select(
        "graph_id",
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
        F.when(a_first, rank_b).otherwise(rank_a).alias("rank_hi"),
    )
    left = oriented.select("graph_id", F.col("lo").alias("u"), F.col("hi").alias("v"), F.col("rank_hi").alias("rv"))
    right = oriented.select(F.col("lo").alias("u"), F.col("hi").alias("w"), F.col("rank_hi").alias("rw"))
    wedges = left.join(right, "u").where(F.col("rv") < F.col("rw"))
    closing = oriented.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
    return wedges.join(closing, ["v", "w"], "left_semi").select("graph_id", "u", "v", "w")


def triangle_counts(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triangles through every declared vertex (0 when none)."""
    per_vertex = (
        triangles(pairs)
        .select(F.explode(F.array("u", "v", "w")).alias("vertex_id"))
        .groupBy("vertex_id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return vertices.select("vertex_id", "graph_id").join(per_vertex, "vertex_id", "left").select(
        "vertex_id", "graph_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def clustering_coefficient(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per graph: triangles, wedges and 3 * triangles / wedges (0 without wedges)."""
    tri = triangles(pairs).groupBy("graph_id").agg(F.count(F.lit(1)).alias("triangles"))
    wedges = neighbor_counts(vertices, pairs).groupBy("graph_id").agg(
        F.sum("wedges").cast("bigint").alias("wedges")
    )
    joined = wedges.join(tri, "graph_id", "left")
    t = F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint")
    coefficient = F.coalesce(F.try_divide(3.0 * t, F.col("wedges").cast("double")), F.lit(0.0))
    return joined.select("graph_id", t.alias("triangles"), "wedges", coefficient.alias("coefficient"))


def drop_isolated(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that are the src or dst of at least one edge of their graph; self-loops count."""
    ends = edges.select("graph_id", F.col("src").alias("vertex_id")).unionByName(
        edges.select("graph_id", F.col("dst").alias("vertex_id"))
    )
    return vertices.join(ends, ["vertex_id", "graph_id"], "left_semi")


def merge_graphs(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unify vertices by label across graphs, renumbered 0.. in code-point order of label.

    Returns the merged vertex table ``(id, label)`` and every edge row whose both ends carry
    a label, with merged ``src`` / ``dst``, both labels, its source graph and relation.
    """
    labelled = vertices.where(F.col("label").isNotNull()).select("vertex_id", "label")
    merged = with_row_index(
        labelled.select("label").distinct(), ["label"], offset=0, name="id", first=True
    )
    mapping = labelled.join(merged, "label").select("vertex_id", "id", "label")
    src = mapping.select(
        F.col("vertex_id").alias("src"), F.col("id").alias("new_src"), F.col("label").alias("src_label")
    )
    dst = mapping.select(
        F.col("vertex_id").alias("dst"), F.col("id").alias("new_dst"), F.col("label").alias("dst_label")
    )
    remapped = edges.join(src, "src").join(dst, "dst").select(
        "graph_id",
        F.col("new_src").alias("src"),
        F.col("new_dst").alias("dst"),
        "src_label",
        "dst_label",
        "relation",
    )
    return merged, remapped


def first_vertex(vertices: DataFrame) -> DataFrame:
    """``(graph_id, origin)``: the smallest vertex id of each graph."""
    return vertices.groupBy("graph_id").agg(F.min("vertex_id").alias("origin"))


def component_sizes(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices and edge rows per component; ``components`` is ``(vertex_id, graph_id, component)``."""
    vertex_counts = components.groupBy("graph_id", "component").agg(
        F.count(F.lit(1)).alias("vertices")
    )
    by_src = components.select(F.col("vertex_id").alias("src"), "component")
    edge_counts = edges.join(by_src, "src").groupBy("component").agg(
        F.count(F.lit(1)).alias("edges")
    )
    return vertex_counts.join(edge_counts, "component", "left").select(
        "graph_id", "component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )
