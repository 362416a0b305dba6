"""Iterative graph algorithms: shortest paths, minimum spanning forests and greedy walks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.components import FEW_EDGES, root_components, smallest_reachable
from tablescope.session import cut_lineage, cut_lineage_counting, shuffled

#: The ids of up to so many vertices are sent to every task, to pick their edges without a shuffle.
FEW_VERTICES = 100_000


def shortest_paths(
    origins: DataFrame, edges: DataFrame, max_rounds: int = 100000
) -> DataFrame:
    """Least-weight directed paths from ``origins(vertex_id)`` along ``edges(src, dst, weight)``.

    Returns ``(vertex_id, distance, hops, path)`` for every reached vertex; ``path`` lists the
    vertices from the origin up to but excluding the vertex.  Among paths of least distance
    the one with fewest hops wins, then the lexicographically smallest path.  That order is
    preserved by extending a path, so a frontier relaxation (Bellman-Ford restricted to the
    vertices that improved last round) converges to it.  Weights must be non-negative.
    Several origins may be given when they lie in disjoint graphs.
    """
    start = F.struct(
        F.lit(0.0).alias("d"), F.lit(0).alias("h"), F.array().cast("array<bigint>").alias("p")
    )
    best, changed = cut_lineage_counting(
        origins.select("vertex_id", start.alias("s"), F.lit(True).alias("changed")),
        F.lit(True),
    )
    links = cut_lineage(edges.select("src", "dst", F.col("weight").cast("double").alias("w")))
    for _ in range(max_rounds):
        frontier = best.where(F.col("changed"))
        if changed == 0:
            return best.select(
                "vertex_id",
                F.col("s.d").alias("distance"),
                F.col("s.h").alias("hops"),
                F.col("s.p").alias("path"),
            )
        leaving = links
        if changed <= FEW_VERTICES:
            leaving = links.join(F.broadcast(frontier.select(F.col("vertex_id").alias("src"))), "src", "left_semi")
        offers = (
            leaving.join(shuffled(frontier.withColumnRenamed("vertex_id", "src")), "src")
            .select(
                F.col("dst").alias("vertex_id"),
                F.struct(
                    (F.col("s.d") + F.col("w")).alias("d"),
                    (F.col("s.h") + 1).alias("h"),
                    F.concat(F.col("s.p"), F.array(F.col("src"))).alias("p"),
                ).alias("offer"),
            )
            .groupBy("vertex_id")
            .agg(F.min("offer").alias("offer"))
        )
        better = F.col("offer").isNotNull() & (F.col("s").isNull() | (F.col("offer") < F.col("s")))
        best, changed = cut_lineage_counting(
            best.join(offers, "vertex_id", "full").select(
                "vertex_id",
                F.when(better, F.col("offer")).otherwise(F.col("s")).alias("s"),
                better.alias("changed"),
            ),
            F.col("changed"),
        )
    raise RuntimeError(f"shortest paths did not converge in {max_rounds} rounds")


_REACHED = "region BIGINT, vertex_id BIGINT, distance DOUBLE, hops BIGINT, waits BOOLEAN"


def _first_of_each(vertex: np.ndarray, distance: np.ndarray, hops: np.ndarray) -> np.ndarray:
    """The rows with the least distance, then the fewest hops, of every vertex."""
    order = np.lexsort((hops, distance, vertex))
    first = np.ones(len(order), bool)
    first[1:] = vertex[order][1:] != vertex[order][:-1]
    return order[first]


def _follow(links: pa.Table, reached: pa.Table) -> pa.Table:
    """Follow all paths within one region to their ends, and name the vertices they reach outside it."""
    if not len(reached):
        return reached
    region = reached["region"][0].as_py()
    src, dst, to, weight = (links[c].to_numpy() for c in ("src", "dst", "to", "weight"))
    seen, at, far, waits = (reached[c].to_numpy() for c in ("vertex_id", "distance", "hops", "waits"))
    inside = to == region
    ids = np.unique(np.concatenate([src, dst[inside], seen]))
    order = np.argsort(src, kind="stable")
    src, dst, to, weight, inside = src[order], dst[order], to[order], weight[order], inside[order]
    starts, ends = np.searchsorted(src, ids), np.searchsorted(src, ids, side="right")
    target = np.where(inside, np.searchsorted(ids, dst), -1)

    distance, hops = np.full(len(ids), np.inf), np.full(len(ids), np.iinfo(np.int64).max)
    place = np.searchsorted(ids, seen)
    known = ~waits
    distance[place[known]], hops[place[known]] = at[known], far[known]
    improved = np.zeros(len(ids), bool)
    vertex, away, count = place[waits], at[waits], far[waits]
    while len(vertex):
        best = _first_of_each(vertex, away, count)
        vertex, away, count = vertex[best], away[best], count[best]
        better = (away < distance[vertex]) | ((away == distance[vertex]) & (count < hops[vertex]))
        vertex = vertex[better]
        distance[vertex], hops[vertex], improved[vertex] = away[better], count[better], True
        link, source = _links_of(vertex, starts, ends)
        link, source = link[inside[link]], source[inside[link]]
        vertex, away, count = target[link], distance[source] + weight[link], hops[source] + 1

    link, source = _links_of(np.flatnonzero(improved), starts, ends)
    link, source = link[~inside[link]], source[~inside[link]]
    away, count = distance[source] + weight[link], hops[source] + 1
    best = _first_of_each(dst[link], away, count)
    own = np.flatnonzero(hops < np.iinfo(np.int64).max)
    return pa.table({
        "region": np.concatenate([np.full(len(own), region), to[link][best]]),
        "vertex_id": np.concatenate([ids[own], dst[link][best]]),
        "distance": np.concatenate([distance[own], away[best]]),
        "hops": np.concatenate([hops[own], count[best]]),
        "waits": np.arange(len(own) + len(best)) >= len(own),
    })


def _links_of(vertex: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(link, vertex)`` for every link that leaves the vertices; a vertex has the links from its start to its end."""
    counts = ends[vertex] - starts[vertex]
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts[vertex] - before, counts), np.repeat(vertex, counts)


def shortest_distances(
    origins: DataFrame, edges: DataFrame, regions: DataFrame, max_rounds: int = 100000
) -> DataFrame:
    """``(vertex_id, distance, hops)`` of least-weight directed paths, for every reached vertex.

    Takes what :func:`shortest_paths` takes, and ``regions(id, region)`` for every vertex.  A round
    follows paths through whole regions, one task each, and hands on those that leave; so
    there are as many rounds as a path crosses borders, not as it has edges.  The result does not
    depend on the regions, but they should hold vertices that are linked with each other.
    """
    here = regions.select(F.col("id").alias("src"), "region")
    there = regions.select(F.col("id").alias("dst"), F.col("region").alias("to"))
    links = cut_lineage(
        edges.select("src", "dst", F.col("weight").cast("double").alias("weight"))
        .join(here, "src").join(there, "dst").select("region", "src", "dst", "to", "weight").repartition("region"),
        "region",
    )
    reached, waiting = cut_lineage_counting(
        origins.join(regions.withColumnRenamed("id", "vertex_id"), "vertex_id").select(
            "region", "vertex_id", F.lit(0.0).alias("distance"), F.lit(0).cast("bigint").alias("hops"),
            F.lit(True).alias("waits"),
        ),
        F.lit(True),
    )
    for _ in range(max_rounds):
        if not waiting:
            return reached.select("vertex_id", "distance", "hops")
        entered = [r["region"] for r in reached.where("waits").select("region").distinct().collect()]
        active = F.col("region").isin(entered)
        followed = (
            links.where(active).groupBy("region")
            .cogroup(reached.where(active).groupBy("region"))
            .applyInArrow(_follow, _REACHED)
        )
        reached, waiting = cut_lineage_counting(reached.where(~active).unionByName(followed), F.col("waits"))
    raise RuntimeError(f"shortest distances did not converge in {max_rounds} rounds")


def _forest_in_one_task(live: DataFrame) -> DataFrame:
    """The picks ``e`` of all rounds that are left for the edges ``live(ca, cb, e)`` between components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        weight, a, b, ca, cb = (table[c].to_numpy() for c in ("w", "a", "b", "ca", "cb"))
        order = np.lexsort((b, a, weight))
        ends = np.unique(np.concatenate([ca[order], cb[order]]), return_inverse=True)[1].reshape(2, -1)
        edge = np.arange(len(order))  # by rank, so the first edge at a component is its lightest
        picked = []
        while len(edge):
            both, twice = np.concatenate(ends), np.concatenate([edge, edge])
            lightest = np.full(both.max() + 1, len(order))
            np.minimum.at(lightest, both, twice)
            chosen = np.unique(lightest[lightest < len(order)])
            picked.append(chosen)
            at = np.searchsorted(edge, chosen)
            ids, roots = smallest_reachable(ends[0][at], ends[1][at])
            root = np.arange(both.max() + 1)
            root[ids] = roots
            ends = root[ends]
            apart = ends[0] != ends[1]
            ends, edge = ends[:, apart], edge[apart]
        rows = order[np.concatenate(picked)] if picked else order
        yield pa.RecordBatch.from_arrays([pa.array(v[rows]) for v in (weight, a, b)], ["w", "a", "b"])

    plain = live.select("e.w", "e.a", "e.b", "ca", "cb").coalesce(1)
    found = plain.mapInArrow(run, "w DOUBLE, a BIGINT, b BIGINT")
    return found.select(F.struct("w", "a", "b").alias("e"))


def minimum_spanning_forest(
    edges: DataFrame, max_rounds: int = 64, few_edges: int = FEW_EDGES
) -> DataFrame:
    """Minimum spanning forest of undirected ``edges(a, b, weight)``, returned as ``(a, b, weight)``.

    Borůvka rounds under the strict order (weight, a, b): every component picks its lightest
    edge to another component, and the picks are kept.  Each component then points to the
    component at the other end of its pick; under a strict order the only cycles are mutual
    picks, whose smaller id becomes the root, and pointer jumping takes every component to its
    root.  Edges inside a merged component are dropped and only the lightest edge between two
    components survives.  The result equals Kruskal's: an edge is kept unless lighter kept
    edges already connect its ends.  Components at least halve every round, so rounds are
    O(log V), and each round is cut from the lineage by a reliable checkpoint.  Once at most
    ``few_edges`` edges are left, a single task does the remaining rounds.
    """
    rank = F.struct(F.col("weight").cast("double").alias("w"), F.col("a"), F.col("b"))
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "weight"
    )
    live = pairs.groupBy("a", "b").agg(F.min(rank).alias("e"))
    live, remaining = cut_lineage_counting(
        live.select(F.col("a").alias("ca"), F.col("b").alias("cb"), "e"), F.lit(True)
    )
    kept: list[DataFrame] = []
    for _ in range(max_rounds):
        if remaining == 0:
            break
        if remaining <= few_edges:
            kept.append(cut_lineage(_forest_in_one_task(live)))
            break
        offers = live.select(F.col("ca").alias("c"), F.col("cb").alias("o"), "e").unionByName(
            live.select(F.col("cb").alias("c"), F.col("ca").alias("o"), "e")
        )
        picks = offers.groupBy("c").agg(F.min(F.struct("e", "o")).alias("pick")).select(
            "c", F.col("pick.e").alias("e"), F.col("pick.o").alias("o")
        )
        picks = cut_lineage(picks)
        kept.append(picks.select("e").distinct())
        back = picks.select(F.col("c").alias("o"), F.col("o").alias("oo"))
        parent = picks.join(shuffled(back), "o", "left").select(
            "c",
            F.when((F.col("oo") == F.col("c")) & (F.col("c") < F.col("o")), F.col("c"))
            .otherwise(F.col("o"))
            .alias("p"),
        )
        roots = root_components(parent)
        ra = roots.select(F.col("c").alias("ca"), F.col("p").alias("ra"))
        rb = roots.select(F.col("c").alias("cb"), F.col("p").alias("rb"))
        moved = live.join(shuffled(ra), "ca", "left").join(shuffled(rb), "cb", "left").select(
            F.coalesce("ra", "ca").alias("x"), F.coalesce("rb", "cb").alias("y"), "e"
        )
        live, remaining = cut_lineage_counting(
            moved.where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("ca"), F.greatest("x", "y").alias("cb"), "e")
            .groupBy("ca", "cb")
            .agg(F.min("e").alias("e")),
            F.lit(True),
        )
    else:
        raise RuntimeError(f"spanning forest did not converge in {max_rounds} rounds")
    spark = edges.sparkSession
    if not kept:
        return spark.createDataFrame([], "a BIGINT, b BIGINT, weight DOUBLE")
    chosen = kept[0]
    for more in kept[1:]:
        chosen = chosen.unionByName(more)
    return chosen.select(
        F.col("e.a").alias("a"), F.col("e.b").alias("b"), F.col("e.w").alias("weight")
    )


WALK_SCHEMA = "graph_id BIGINT, origin BIGINT, step INT, src BIGINT, dst BIGINT, weight DOUBLE"


def _walk_one_graph(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy walk over one graph's simple weighted adjacency (a sequential process)."""
    graph_id = int(pdf["graph_id"].iloc[0])
    origin = int(pdf["origin"].iloc[0])
    a = pdf["a"].to_numpy(np.int64)
    b = pdf["b"].to_numpy(np.int64)
    w = pdf["w"].to_numpy(np.float64)
    v = np.concatenate([a, b])
    n = np.concatenate([b, a])
    ww = np.concatenate([w, w])
    order = np.lexsort((n, ww, v))  # by vertex, then weight, then neighbour id
    v, n, ww = v[order], n[order], ww[order]
    starts = {}
    uniq, first = np.unique(v, return_index=True)
    ends = np.append(first[1:], len(v))
    for u, s, e in zip(uniq.tolist(), first.tolist(), ends.tolist()):
        starts[u] = (s, e)
    visited = {origin}
    cur = origin
    steps = []
    while cur in starts:
        s, e = starts[cur]
        nxt = None
        for k in range(s, e):
            if int(n[k]) not in visited:
                nxt = k
                break
        if nxt is None:
            break
        dst = int(n[nxt])
        steps.append((graph_id, origin, len(steps) + 1, cur, dst, float(ww[nxt])))
        visited.add(dst)
        cur = dst
    return pd.DataFrame(steps, columns=["graph_id", "origin", "step", "src", "dst", "weight"])


def greedy_walks(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """From each graph's origin, repeatedly take the lightest edge (either direction) to an
    unvisited vertex, ties to the smaller neighbour id, until none is left.

    ``origins(graph_id, origin)``; ``edges(graph_id, src, dst, weight)`` with usable weights.
    Parallel edges are reduced to their lightest weight and self-loops dropped before the
    shuffle; the walk itself is sequential, so each graph is walked inside one task.
    """
    simple = (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            "graph_id",
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
            F.col("weight").cast("double").alias("w"),
        )
        .groupBy("graph_id", "a", "b")
        .agg(F.min("w").alias("w"))
    )
    with_origin = simple.join(origins, "graph_id")
    return with_origin.groupBy("graph_id").applyInPandas(_walk_one_graph, WALK_SCHEMA)
