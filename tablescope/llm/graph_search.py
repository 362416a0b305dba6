"""Approximate nearest neighbours by beam search in robust-pruned directed graphs.

Vectors are dealt into shards of bounded size and every shard gets a graph of its own.  Points
are inserted in batches: a greedy search from the entry point proposes neighbours, and pruning
keeps a near one only if no kept neighbour is clearly nearer to it, so that the few edges of a
point lead into all directions.  A query walks every shard's graph with a beam of the best
points seen so far; the best of all shards are ranked by the exact measure.

The measure is the inner product.  Inside a shard vectors get one more component that makes
them all equally long, which turns the largest inner product into the smallest distance.
Equal vectors are one point of the graph and are told apart again in the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average.  A query visits every shard, so large ones save work.
SHARD_VECTORS, BLOCK_QUERIES = 16_000, 8_000
#: Edges kept by pruning, edges allowed until a point is pruned again, relaxation of distances.
DEGREE, MOST_DEGREE, RELAXED = 28, 42, 1.2
#: Points in the beam while inserting and while searching.
INSERT_BEAM, SEARCH_BEAM = 64, 128
BATCH = 256


@dataclass
class PointGraph:
    """Points, their squared lengths and the table of their edges (-1: none)."""

    points: np.ndarray
    edges: np.ndarray
    entry: int

    @property
    def lengths(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.points, self.points)


def beam_search(graph: PointGraph, queries: np.ndarray, beam: int, inserted: int | None = None):
    """``(points, distances)`` of the ``beam`` nearest points met by each query, nearest first.

    Missing entries are -1 with an infinite distance.  Distances are squared and lack the
    query's own length.  The walk ends when every point in the beam has been expanded.
    """
    count, lengths = len(queries), graph.lengths
    size = len(graph.points) if inserted is None else inserted
    rows = np.arange(count)
    ids = np.full((count, beam), -1, np.int64)
    far = np.full((count, beam), np.inf, np.float32)
    done = np.ones((count, beam), bool)
    seen = np.zeros((count, size + 1), bool)  # the last column stands for missing edges
    ids[:, 0], done[:, 0] = graph.entry, False
    far[:, 0] = lengths[graph.entry] - 2 * queries @ graph.points[graph.entry]
    seen[:, graph.entry] = seen[:, -1] = True
    active = rows
    while len(active):
        at = np.argmin(done[active], axis=1)
        done[active, at] = True
        near = graph.edges[ids[active, at]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        seen[:, -1] = True
        row, place = np.nonzero(new)  # most neighbours have been met before: measure only the others
        met = near[row, place]
        away = np.full(near.shape, np.inf, np.float32)
        away[row, place] = lengths[met] - 2 * np.einsum("ij,ij->i", graph.points[met], queries[active[row]])
        all_far = np.concatenate([far[active], away], 1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, best, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], 1), best, 1)
        flags = np.concatenate([done[active], ~new], 1)
        done[active] = np.take_along_axis(flags, best, 1)
        active = active[~done[active].all(1)]
    return np.where(np.isinf(far), -1, ids), far


def robust_prune(points: np.ndarray, own: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """For each point of ``own`` up to ``DEGREE`` diverse neighbours from its row of ``pool``.

    The nearest candidate is kept; all candidates are dropped to which it is nearer, by the
    factor ``RELAXED``, than the point itself; and so on.  -1 stands for no candidate.
    """
    kept = np.full((len(own), DEGREE), -1, np.int64)
    pool = np.sort(pool, axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
    there = points[pool] - points[own][:, None]
    away = np.einsum("ijk,ijk->ij", there, there)
    apart = away[:, :, None] + away[:, None] - 2 * there @ there.transpose(0, 2, 1)
    away[(pool < 0) | (pool == own[:, None])] = np.inf
    rows = np.arange(len(own))
    open_ = np.isfinite(away)
    for place in range(DEGREE):
        pick = np.argmin(np.where(open_, away, np.inf), axis=1)
        some = open_[rows, pick]
        if not some.any():
            break
        kept[some, place] = pool[some, pick[some]]
        open_ &= RELAXED**2 * apart[rows, pick] > away
        open_[rows, pick] = False
    return kept


def build_graph(points: np.ndarray) -> PointGraph:
    """Insert all points, in their order, in batches no larger than the graph so far."""
    size = len(points)
    middle = points.mean(0)
    start = int(np.argmin(((points[: min(size, 4096)] - middle) ** 2).sum(1)))
    order = np.concatenate([[start], np.delete(np.arange(size), start)])
    points = points[order]
    graph = PointGraph(points, np.full((size, MOST_DEGREE), -1, np.int64), 0)
    done = 1
    while done < size:
        new = np.arange(done, min(size, done + min(BATCH, done)))
        near, _ = beam_search(PointGraph(points[:done], graph.edges[:done], 0), points[new], INSERT_BEAM)
        if done < 2 * BATCH:  # points of one batch would not find each other in a small graph
            near = np.concatenate([near, np.broadcast_to(new, (len(new), len(new)))], 1)
        graph.edges[new, :DEGREE] = robust_prune(points, new, near)
        _link_back(graph, new)
        done = int(new[-1]) + 1
    back = np.argsort(order)
    edges = np.where(graph.edges >= 0, order[graph.edges], -1)[back]
    return PointGraph(points[back], edges, start)


def _link_back(graph: PointGraph, new: np.ndarray) -> None:
    """Add the reverse of every edge of the new points; prune points that get too many."""
    targets = graph.edges[new, :DEGREE]
    source = np.repeat(new, DEGREE)[targets.reshape(-1) >= 0]
    target = targets.reshape(-1)[targets.reshape(-1) >= 0]
    fresh = ~(graph.edges[target] == source[:, None]).any(1)
    source, target = source[fresh], target[fresh]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    ends, first, count = np.unique(target, return_index=True, return_counts=True)
    degree = (graph.edges[ends] >= 0).sum(1)
    place = np.arange(len(target)) - np.repeat(first, count) + np.repeat(degree, count)
    fits = np.repeat(degree + count <= MOST_DEGREE, count)
    graph.edges[target[fits], place[fits]] = source[fits]
    full = np.flatnonzero(degree + count > MOST_DEGREE)
    for part in np.array_split(full, max(1, len(full) // BATCH)):
        if not len(part):
            continue
        pool = np.full((len(part), MOST_DEGREE + int(count[part].max())), -1, np.int64)
        pool[:, :MOST_DEGREE] = graph.edges[ends[part]]
        for row, i in enumerate(part):
            pool[row, MOST_DEGREE : MOST_DEGREE + count[i]] = source[first[i] : first[i] + count[i]]
        graph.edges[ends[part]] = -1
        graph.edges[ends[part], :DEGREE] = robust_prune(graph.points, ends[part], pool)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v, dims)``: one vector of doubles for each id.

    Ids and vectors that are null, and vectors that are zero or hold null or non-finite
    components, take no part.  Of several vectors with one id the smallest counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    # Adding 0 turns -0.0 into 0.0, so vectors that are equal have equal bytes too.
    v = F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0))
    return (
        rows.select(F.col(key).alias("id"), v.alias("v"))
        .where(F.col("id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("v").alias("v"))
        .withColumn("dims", F.size("v"))
    )


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def build_index(vectors: DataFrame) -> DataFrame:
    """``(dims, shard, shards, ids, vectors, edges, entry)``: one row for every shard's graph.

    ``vectors`` has the columns of :func:`usable_vectors`.  Vectors of different sizes have
    nothing in common and go to different shards.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        points = _matrix(table)
        alone = np.unique(points, axis=0)
        lengths = np.einsum("ij,ij->i", alone, alone)
        rest = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        order = np.random.default_rng(0).permutation(len(alone))
        graph = build_graph(np.column_stack([alone, rest])[order].astype(np.float32))
        return pa.table(
            {
                "dims": table.column("dims")[:1], "shard": table.column("shard")[:1],
                "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                "vectors": pa.array([points.tobytes()], pa.binary()),
                "points": pa.array([graph.points.tobytes()], pa.binary()),
                "edges": pa.array([graph.edges.astype(np.int32).tobytes()], pa.binary()),
                "entry": pa.array([graph.entry], pa.int32()),
            }
        )

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("dims", "shard").applyInArrow(
        build, "dims int, shard int, ids binary, vectors binary, points binary, edges binary, entry int"
    )


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query.

    ``index`` comes from :func:`build_index` and should be read from a written table, ``queries``
    has the columns of :func:`usable_vectors`.  Candidates are all vectors of the query's size
    but those with its id; ties go to the smaller id.  With fewer candidates than ``k``, all are
    returned.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def search(graphs: pa.Table, block: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if graphs.num_rows and block.num_rows:
            row = graphs.to_pylist()[0]
            ids, asked, own = np.frombuffer(row["ids"], np.int64), block.column("id").to_numpy(), _matrix(block)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            points = np.frombuffer(row["points"], np.float32).reshape(-1, vectors.shape[1] + 1)
            edges = np.frombuffer(row["edges"], np.int32).reshape(len(points), -1).astype(np.int64)
            graph = PointGraph(points, edges, row["entry"])
            # Members of each point: the ids whose vectors are equal, in ascending order.
            same: dict[bytes, list[int]] = {}
            for i, vector in enumerate(vectors.astype(np.float32)):
                same.setdefault(vector.tobytes(), []).append(i)
            members = [same[p.tobytes()] for p in np.ascontiguousarray(points[:, :-1])]
            beam = max(SEARCH_BEAM, 2 * k)
            for at in range(0, len(own), BATCH):
                part = own[at : at + BATCH]
                wide = np.column_stack([part, np.zeros(len(part))]).astype(np.float32)
                near, _ = beam_search(graph, wide, beam)
                for query, vector, row_ids in zip(asked[at : at + BATCH], part, near, strict=True):
                    rows = np.array([i for p in row_ids[row_ids >= 0] for i in members[p][: k + 1]])
                    rows = rows[ids[rows] != query]
                    score = np.einsum("ij,j->i", vectors[rows], vector)
                    best = np.lexsort((ids[rows], -score))[:k]
                    found[0].append(np.full(len(best), query))
                    found[1].append(ids[rows][best])
                    found[2].append(score[best])
        columns = [np.concatenate(c) if c else [] for c in found]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"]
        )

    key = ["dims", "shard", "block"]
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    graphs = index.withColumn("block", F.explode(numbers))
    places = index.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    asked = (
        queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit("query")), F.lit(blocks)).cast("int"))
        .join(F.broadcast(places), "dims")
        .withColumn("shard", F.explode("shards"))
        .drop("shards")
    )
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
