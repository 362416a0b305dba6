"""Exact k-nearest-neighbour search by Spark over the leaves of a space-partitioning tree.

Points are ``(id, coords)`` with coords an array of doubles of one length.

1. Identical locations are reduced to their k + 1 smallest ids as *targets*: no point ever
   needs more copies of one location than that (ties go to the smaller id).  The other
   copies at such a crowded place have the first k ids there as neighbours.
2. A sample of the targets gives the cuts of a tree, whose leaves hold about equally many
   targets however unevenly these lie.  The cuts decide how fast the search is, never what
   it finds.  Groups too small for a tree share leaves.
3. Every target is compared with its own leaf.  Nothing further away than the k-th
   neighbour found there matters, so only leaves within that distance are searched next,
   nearest first.  Points with many such leaves visit a few, which shortens the distance,
   before they go on.

A point is compared with a few leaves of bounded size, so the work grows with the number of
points, and a far outlier or a dense blob does not change the leaves of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.scalars import similarity
from tablescope.session import cut_lineage, cut_lineage_counting

#: One target in so many is sampled for the cuts of the tree, and a leaf keeps so many of the sample, or k + 1.
SAMPLED, LEAF_SAMPLE = 32, 8
#: About how many points :func:`regions` puts into a region, at most twice as many.
REGION_POINTS = 50_000
#: Leaves that a point visits in its first round away from its own; each later round allows eight times as many.
FIRST_VISITS = 8
#: Distances computed at once, and the points whose leaves are looked up at once.
_BLOCK, _LOOKUPS = 1 << 14, 512
_NEAR = "near ARRAY<STRUCT<distance: DOUBLE, dst: BIGINT>>"
_NOTHING = (np.empty(0, int), np.empty(0), np.empty(0, int))
_NEAR_TYPE = pa.list_(pa.struct([("distance", pa.float64()), ("dst", pa.int64())]))


def valid_points(df: DataFrame, id_col: str, coords: str, dims: int, *kept: str) -> DataFrame:
    """``(id, p, *kept)`` of rows whose ``coords`` has exactly ``dims`` elements, all non-null and finite."""
    c = F.col(coords)
    finite = F.forall(
        c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
    return df.where(c.isNotNull() & (F.size(c) == dims) & finite).select(
        F.col(id_col).cast("bigint").alias("id"), c.cast("array<double>").alias("p"), *kept
    )


@dataclass
class Tree:
    """Cuts of space, one tree per large group; a node without an axis is a leaf.

    Coordinates below ``cut`` go to the node ``below``, others to the node after it.
    """

    roots: dict
    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray

    @classmethod
    def fit(cls, samples: dict, least: int) -> Tree:
        """Halve the sampled points of every group while both halves keep ``least`` of them."""
        axis, cut, below, roots = [], [], [], {}

        def add(points: np.ndarray) -> tuple[int, np.ndarray]:
            axis.append(-1)
            cut.append(0.0)
            below.append(-1)
            return len(axis) - 1, points

        for group, sample in samples.items():
            todo = [add(sample)]
            roots[group] = todo[0][0]
            while todo:
                node, points = todo.pop()
                if len(points) < 2 * least:
                    continue
                low, middle, high = np.quantile(points, [0.25, 0.5, 0.75], axis=0)
                for a in np.argsort(low - high, kind="stable"):
                    left = points[:, a] < middle[a]
                    if least <= left.sum() <= len(points) - least:
                        axis[node], cut[node], below[node] = a, middle[a], len(axis)
                        todo += [add(points[left]), add(points[~left])]
                        break
        return cls(roots, np.array(axis, int), np.array(cut, float), np.array(below, int))

    def leaves(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The leaf of every point below its ``node``; -1 stays."""
        node = node.copy()
        rows = np.flatnonzero(node >= 0)
        while len(rows := rows[self.axis[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = self.below[at] + (points[rows, self.axis[at]] >= self.cut[at])
        return node

    def within(self, points: np.ndarray, node: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` of all leaves that reach into the radius around each point: its own, then the nearest."""
        row = np.arange(len(points))
        gaps = np.zeros(points.shape)  # per axis, how far the node lies from the point
        other = np.zeros(len(points), bool)
        done = []
        while len(row) or not done:
            leaf = self.axis[node] < 0
            done.append((row[leaf], node[leaf], np.sqrt((gaps[leaf] ** 2).sum(axis=1)), other[leaf]))
            row, node, gaps, other = row[~leaf], node[~leaf], gaps[~leaf], other[~leaf]
            axis, each = self.axis[node], np.arange(len(row))
            beyond = points[row, axis] - self.cut[node]
            far = gaps.copy()
            far[each, axis] = np.maximum(far[each, axis], np.abs(beyond))
            near_node, far_node = self.below[node] + (beyond >= 0), self.below[node] + (beyond < 0)
            reached = np.sqrt((far**2).sum(axis=1)) * (1 - 1e-9) <= radius[row]
            row = np.concatenate([row, row[reached]])
            node = np.concatenate([near_node, far_node[reached]])
            gaps = np.concatenate([gaps, far[reached]])
            other = np.concatenate([other, np.ones(reached.sum(), bool)])
        row, node, gap, other = (np.concatenate(part) for part in zip(*done))
        order = np.lexsort((node, gap, other, row))
        return row[order], node[order]


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _nearest(
    ids: np.ndarray, points: np.ndarray, target_ids: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, distance, target id)`` of the k nearest other targets of every point, in order, ties to the smaller id.

    Of one location there are at most k + 1 targets, so a point is among its own k + 1 nearest.
    """
    found = []
    step = max(1, _BLOCK // len(targets))
    most = min(k + 1, len(targets))
    for start in range(0, len(points), step):
        block = points[start:start + step]
        away = np.zeros((len(block), len(targets)))
        for a in range(points.shape[1]):
            gap = block[:, a, None] - targets[None, :, a]
            gap *= gap
            away += gap
        np.sqrt(away, out=away)
        last = np.partition(away, most - 1, axis=1)[:, most - 1]
        row, column = np.nonzero(away <= last[:, None])
        distance, dst = away[row, column], target_ids[column]
        other = dst != ids[start + row]
        row, distance, dst = row[other], distance[other], dst[other]
        order = np.lexsort((dst, distance, row))
        row, distance, dst = row[order], distance[order], dst[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((start + row[kept], distance[kept], dst[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _with_near(rows: pa.Table, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Table:
    row, distance, dst = found
    values = pa.StructArray.from_arrays([pa.array(distance), pa.array(dst)], ["distance", "dst"])
    near = _lists(np.bincount(row, minlength=len(rows)), values).cast(_NEAR_TYPE)
    return rows.select(["id", "g", "p"]).append_column("near", near)


def _top(k: int) -> Column:
    """The k nearest of all neighbours collected for a point."""
    return F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)


def knn(points: DataFrame, k: int, group: str | None = None, exact: bool = True) -> DataFrame:
    """Exact k nearest neighbours of every point among the points of its group.

    ``points`` is ``(id, p[, group])``; ids are unique within a group, which is a number or a
    string.  Returns ``(src, dst, distance[, group])`` with min(k, n - 1) rows per point, ties to
    the smaller dst; a point never links to itself, but a copy of it is a neighbour at distance 0.

    With ``exact=False`` every point visits its own leaf and the nearest few around it, once: the
    distances are exact, the neighbour sets nearly so.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    g = F.col(group) if group else F.lit(0).cast("bigint")
    pts = points.select("id", "p", g.alias("g")).where("g is not null")
    first = pts.select(F.size("p").alias("d")).head()
    if first is None:
        return _empty(points, group)
    dims = int(first["d"])

    # 1. targets: at most k + 1 ids per identical location.
    same_place = Window.partitionBy("g", "p").orderBy("id")
    ranked = pts.withColumn("r", F.row_number().over(same_place)).where(F.col("r") <= k + 1)
    targets, crowded = cut_lineage_counting(ranked, F.col("r") == k + 1)

    # 2. the tree, and the leaf of every target.
    least = max(LEAF_SAMPLE, k + 1)
    tree, shared = _fit(targets, least)
    kind = pts.schema["g"].dataType.simpleString()
    placed = cut_lineage(_placed(targets.select("id", "g", "p"), tree, shared, dims, kind))

    # 3. every target's own leaf, then the leaves within reach.
    def own(rows: pa.Table) -> pa.Table:
        ids, at = rows["id"].to_numpy(), _matrix(rows["p"], dims)
        codes = rows["g"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        found = []
        for members in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
            if len(members) > 1:
                row, distance, dst = _nearest(ids[members], at[members], ids[members], at[members], k)
                found.append((members[row], distance, dst))
        if not found:
            return _with_near(rows.slice(0, 0), _NOTHING)
        row, distance, dst = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(row, kind="stable")
        return _with_near(rows, (row[order], distance[order], dst[order]))

    state = f"id BIGINT, g {kind}, p ARRAY<DOUBLE>, {_NEAR}"
    found = placed.groupBy("tile").applyInArrow(own, state).withColumn("visited", F.lit(0))
    done: list[DataFrame] = [] if tree.roots else [cut_lineage(found.select("id", "g", "near"))]
    allowed = FIRST_VISITS
    while tree.roots:
        reached, unfinished = cut_lineage_counting(
            _within_reach(found, tree, allowed, dims, kind, k), F.size("tiles") > 0
        )
        done.append(reached.where(F.size("tiles") == 0).select("id", "g", "near"))
        if not unfinished:
            break
        going = reached.where(F.size("tiles") > 0)
        visits = going.select("id", "g", "p", F.explode("tiles").alias("tile"))
        searched = visits.groupBy("tile").cogroup(placed.groupBy("tile")).applyInArrow(_visit(k, dims), state)
        found = (
            going.select("id", "g", "p", "near", "visited")
            .unionByName(searched.withColumn("visited", F.lit(0)))
            .groupBy("id", "g")
            .agg(F.first("p").alias("p"), _top(k).alias("near"), F.max("visited").alias("visited"))
        )
        if not exact:
            done.append(cut_lineage(found.select("id", "g", "near")))
            break
        allowed *= 8

    edges = None
    for part in done:
        part = part.select(F.col("id").alias("src"), F.explode("near").alias("n"), "g").select(
            "src", "n.dst", "n.distance", "g"
        )
        edges = part if edges is None else edges.unionByName(part)
    if crowded:
        edges = edges.unionByName(_crowded_copies(pts, targets, k))
    if group:
        return edges.select("src", "dst", "distance", F.col("g").alias(group))
    return edges.select("src", "dst", "distance")


def _fit(targets: DataFrame, least: int) -> tuple[Tree, int]:
    """The tree over all groups that fill several leaves, and the number of leaves that the others share."""
    size = least * SAMPLED
    sizes = targets.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    large = cut_lineage(sizes.where(F.col("n") > 2 * size).select("g"))
    shared = 1 + targets.count() // size
    sample = (
        targets.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0)
        .join(F.broadcast(large), "g", "left_semi").select("g", "p").toArrow()
    )
    samples = {}
    if len(sample):
        at = _matrix(sample["p"], len(sample["p"][0]))
        groups = sample["g"].combine_chunks().dictionary_encode()
        codes = groups.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)
        samples = {group: at[part] for group, part in zip(groups.dictionary.to_pylist(), parts)}
    return Tree.fit(samples, least), shared


def _roots(groups: pa.Array, tree: Tree) -> np.ndarray:
    coded = groups.dictionary_encode()
    roots = np.array([tree.roots.get(g, -1) for g in coded.dictionary.to_pylist()], int)
    return roots[coded.indices.to_numpy()]


def _placed(targets: DataFrame, tree: Tree, shared: int, dims: int, kind: str) -> DataFrame:
    """The targets with their ``tile``: a leaf of the tree, or below 0 one that small groups share."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = tree.leaves(_matrix(batch["p"], dims), _roots(batch["g"], tree))
                tile = np.where(leaf < 0, batch["spare"].to_numpy(), leaf)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["g"], batch["p"], pa.array(tile)], ["id", "g", "p", "tile"]
                )

    spare = (-1 - F.pmod(F.xxhash64("g"), F.lit(shared))).cast("bigint").alias("spare")
    return targets.select("id", "g", "p", spare).mapInArrow(
        place, f"id BIGINT, g {kind}, p ARRAY<DOUBLE>, tile BIGINT"
    )


def regions(points: DataFrame) -> DataFrame:
    """``(id, region)`` of every point of ``points(id, p)``: compact parts of space with about equally many points."""
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).select("p").toArrow()
    if not len(sample):
        return points.select("id", F.lit(0).cast("bigint").alias("region"))
    dims = len(sample["p"][0])
    tree = Tree.fit({0: _matrix(sample["p"], dims)}, REGION_POINTS // SAMPLED)
    grouped = points.select("id", F.lit(0).cast("bigint").alias("g"), "p")
    return _placed(grouped, tree, 1, dims, "bigint").select("id", F.col("tile").alias("region"))


def _within_reach(found: DataFrame, tree: Tree, allowed: int, dims: int, kind: str, k: int) -> DataFrame:
    """The points with the next ``tiles`` that may hold nearer neighbours, at most ``allowed``.

    ``visited`` counts the leaves seen after these, the own one included.  A shorter distance only
    drops leaves from the end of a point's list, so the count says where to go on.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _LOOKUPS):
                part = batch.slice(start, _LOOKUPS)
                root, visited = _roots(part["g"], tree), part["visited"].to_numpy()
                rows = np.flatnonzero(root >= 0)
                at = _matrix(part["p"], dims)[rows]
                row, leaf = tree.within(at, root[rows], part["radius"].to_numpy()[rows])
                # The own leaf is the first, and was searched at the start.
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                seen = np.maximum(visited[rows], 1)[row]
                kept = (rank >= seen) & (rank < seen + allowed)
                counts = np.zeros(len(part), int)
                counts[rows] = np.bincount(row[kept], minlength=len(rows))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["g"], part["p"], part["near"],
                     pa.array((np.maximum(visited, 1) + counts).astype("int32")), _lists(counts, pa.array(leaf[kept]))],
                    ["id", "g", "p", "near", "visited", "tiles"],
                )

    last = F.when(F.size("near") == k, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
    return found.select("id", "g", "p", "near", "visited", last.alias("radius")).mapInArrow(
        look, f"id BIGINT, g {kind}, p ARRAY<DOUBLE>, {_NEAR}, visited INT, tiles ARRAY<BIGINT>"
    )


def _visit(k: int, dims: int):
    def visit(rows: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(rows):
            return _with_near(targets.slice(0, 0), _NOTHING)
        return _with_near(rows, _nearest(
            rows["id"].to_numpy(), _matrix(rows["p"], dims), targets["id"].to_numpy(), _matrix(targets["p"], dims), k
        ))

    return visit


def _crowded_copies(pts: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Edges of the points left out of the targets: the first k ids at their place."""
    firsts = cut_lineage(
        targets.groupBy("g", "p").agg(F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > k)
    )
    return pts.join(firsts, ["g", "p"]).where(F.col("id") > F.element_at("ids", -1)).select(
        F.col("id").alias("src"), F.explode(F.slice("ids", 1, k)).alias("dst"), F.lit(0.0).alias("distance"), "g"
    )


def _empty(points: DataFrame, group: str | None) -> DataFrame:
    schema = "src BIGINT, dst BIGINT, distance DOUBLE" + (
        f", `{group}` {points.schema[group].dataType.simpleString()}" if group else ""
    )
    return points.sparkSession.createDataFrame([], schema)


def with_weight(edges: DataFrame) -> DataFrame:
    """Add ``weight = 1 / (1 + distance)``."""
    return edges.select("*", similarity(F.col("distance")).alias("weight"))


def knn_approx_cells(points: DataFrame, k: int, g: int = 3, offsets: tuple[float, ...] = (0.0, 0.5)) -> DataFrame:
    """k nearest among the points sharing a cell of offset grids on the first two coordinates.

    Per axis a of the first two, ``cell = floor((v - min) / (max - min) * (g - 1) + o)`` for
    each offset o (a zero range gives cell 0).  Two points are candidates when their cells
    agree on both axes for some offset.  Each point keeps its k nearest candidates by the
    full Euclidean distance, ties to the smaller id.  The search inside every cell is the
    exact tree search, so no cell is compared all against all.
    """
    b = points.agg(
        *[F.min(F.col("p")[a]).alias(f"lo{a}") for a in range(2)],
        *[F.max(F.col("p")[a]).alias(f"hi{a}") for a in range(2)],
    ).head()
    if b is None or b["lo0"] is None:
        return _empty(points, None)

    def cell(a: int, o: Column) -> Column:
        lo, hi = float(b[f"lo{a}"]), float(b[f"hi{a}"])
        if hi == lo:
            return F.lit(0).cast("bigint")
        return F.floor((F.col("p")[a] - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(g - 1)) + o).cast("bigint")

    o = F.col("o")
    tagged = points.select(
        "id", "p", F.explode(F.array(*[F.lit(float(x)) for x in offsets])).alias("o")
    ).select("id", "p", F.concat_ws(" ", o, cell(0, o), cell(1, o)).alias("cell_key"))
    within = knn(tagged, k, group="cell_key")
    merged = within.groupBy("src", "dst").agg(F.min("distance").alias("distance"))
    best = Window.partitionBy("src").orderBy("distance", "dst")
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("rank")
