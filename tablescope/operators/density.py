"""Density clustering: groups of points that lie close together, and the points that stray.

A point is *core* if at least ``least`` points, itself included, lie within ``radius``.  Core
points linked by a chain of close core points form one cluster.

Space is cut into cells small enough that all points of a cell are close to each other.  A cell
with ``least`` points is therefore core as a whole, and all core points of a cell belong to one
cluster, so dense places need no list of pairs:

1. Points in thinly filled cells are counted against their surroundings.  Cells that lie
   within the radius as a whole add their count; only cells that the radius cuts are
   compared point by point.
2. Two cells are linked if any two of their core points are close.  The boxes around their
   points and one core point of each settle most pairs, and cells that are connected through
   others need no link of their own.  What is left is cut into halves along every axis and
   settled part by part, until a link is found, nothing can be close, or so few points are left
   that comparing them all is cheap.
3. Linked cells are joined into connected components.

Neighbouring cells meet in blocks of cells: a cell is copied to the few blocks that it can reach,
and what looks for its neighbours is not copied at all.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.operators.components import connected_components
from tablescope.session import cut_lineage

#: Two parts of cells are compared point by point when they make at most so many pairs.
FEW_PAIRS = 10_000
#: Room for rounding when boxes decide for all points inside of them.
_SLACK = 1e-9


def _sum_of_squares(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [part * part for part in parts])


def _distance(a: str, b: str, dims: int) -> Column:
    return F.sqrt(_sum_of_squares([F.col(a)[i] - F.col(b)[i] for i in range(dims)]))


def _least_distance(a: tuple[str, str], b: tuple[str, str], dims: int) -> Column:
    """The distance below which no two points of the boxes ``(low, high)`` can lie."""
    gaps = [
        F.greatest(F.lit(0.0), F.col(a[0])[i] - F.col(b[1])[i], F.col(b[0])[i] - F.col(a[1])[i]) for i in range(dims)
    ]
    return F.sqrt(_sum_of_squares(gaps)) * (1 - _SLACK)


def _most_distance(a: tuple[str, str], b: tuple[str, str], dims: int) -> Column:
    """The distance above which no two points of the boxes ``(low, high)`` can lie."""
    spans = [F.greatest(F.col(a[1])[i] - F.col(b[0])[i], F.col(b[1])[i] - F.col(a[0])[i]) for i in range(dims)]
    return F.sqrt(_sum_of_squares(spans)) * (1 + _SLACK)


def _cell(side: float, dims: int) -> Column:
    return F.array(*[F.floor(F.col("p")[i] / side).cast("long") for i in range(dims)])


def _box(dims: int) -> list[Column]:
    """Size and corners of the box around a group's points."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.min(F.col("p")[i]) for i in range(dims)]).alias("low"),
        F.array(*[F.max(F.col("p")[i]) for i in range(dims)]).alias("high"),
    ]


def _with_near_cells(rows: DataFrame, at: str, cells: DataFrame, dims: int) -> DataFrame:
    """Rows, which lie in the cell ``at``, each with all of ``cells(cell, ...)`` that can hold a point close to it.

    Some cells further away come along.
    """
    reach = math.isqrt(dims) + 1
    bits = (2 * reach - 1).bit_length()  # blocks so wide that a cell reaches at most two along an axis

    def block(name: str, steps: tuple[int, ...]) -> Column:
        return F.array(*[F.shiftright(F.col(name)[i] + step, bits) for i, step in enumerate(steps)])

    reached = F.array_distinct(F.array(*[block("cell", steps) for steps in product((-reach, reach), repeat=dims)]))
    # Copied cells are many more than the planner expects, so they must not be broadcast.
    copies = cells.withColumn("block", F.explode(reached)).hint("merge")
    return rows.withColumn("block", block(at, (0,) * dims)).join(copies, "block").drop("block")


def _renamed(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c + suffix) for c in columns])


def _counted(thin: DataFrame, points: DataFrame, cells: DataFrame, radius: float, least: int, dims: int) -> DataFrame:
    """``(id)`` of the points of ``thin(id, p, cell)`` that are core."""
    place, box = ("p", "p"), ("low", "high")
    near = cut_lineage(
        _with_near_cells(thin.withColumnRenamed("cell", "own"), "own", cells, dims)
        .where(_least_distance(place, box, dims) <= radius)
        .withColumn("inside", _most_distance(place, box, dims) <= radius)
        .select("id", "p", "cell", "inside", "n")
    )
    sure = near.groupBy("id").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("sure"), F.sum("n").alias("most")
    )
    sure = cut_lineage(sure.where(F.col("most") >= least))
    open_ids = sure.where(F.col("sure") < least).select("id", "sure")
    compared = (
        near.where(~F.col("inside"))
        .join(open_ids, "id")
        .join(_renamed(points, "_2", "p", "cell"), F.col("cell") == F.col("cell_2"))
        .where(_distance("p", "p_2", dims) <= radius)
        .groupBy("id")
        .agg((F.count(F.lit(1)) + F.first("sure")).alias("total"))
    )
    return sure.where(F.col("sure") >= least).select("id").unionByName(
        compared.where(F.col("total") >= least).select("id")
    )


def _links(core: DataFrame, cells: DataFrame, radius: float, side: float, dims: int) -> DataFrame:
    """``(a, b)``: links between roots that connect all ``cells(cell, root, first, n, low, high)`` with close points.

    ``core`` has the cells' points, and ``first`` is one of them.
    """
    fields = ("root", "cell", "n", "low", "high")
    one, other = ("low_1", "high_1"), ("low_2", "high_2")
    others = _renamed(cells, "_2", "root", "cell", "first", "low", "high").withColumnRenamed("cell_2", "cell")
    sure = (_most_distance(one, other, dims) <= radius) | (_distance("first_1", "first_2", dims) <= radius)
    beside = cut_lineage(
        _with_near_cells(_renamed(cells, "_1", "root", "cell", "first", "low", "high"), "cell_1", others, dims)
        .where(F.col("root_1") < F.col("root_2"))
        .where(_least_distance(one, other, dims) <= radius)
        .select("root_1", "root_2", sure.alias("sure"))
    )
    joined = connected_components(
        cells.select(F.col("root").alias("id")),
        beside.where("sure").select(F.col("root_1").alias("a"), F.col("root_2").alias("b")),
    )
    links = joined.where(F.col("id") != F.col("component")).select(F.col("id").alias("a"), F.col("component").alias("b"))
    # Only cells that are not connected yet are looked at more closely, under the roots of their components.
    grouped = cut_lineage(cells.select(*fields).join(joined.withColumnRenamed("id", "root"), "root"))
    first, second = (_renamed(grouped, suffix, *fields, "component") for suffix in ("_1", "_2"))
    pairs = cut_lineage(
        beside.where(~F.col("sure")).join(first, "root_1").join(second, "root_2")
        .where(F.col("component_1") != F.col("component_2"))
        .drop("root_1", "root_2").withColumnsRenamed({"component_1": "root_1", "component_2": "root_2"})
    )
    while True:
        close = cut_lineage(
            pairs.where(_least_distance(one, other, dims) <= radius)
            .withColumn("sure", _most_distance(one, other, dims) <= radius)
        )
        found = close.where("sure").select(F.col("root_1").alias("a"), F.col("root_2").alias("b")).distinct()
        rest = cut_lineage(close.join(
            found.select(F.col("a").alias("root_1"), F.col("b").alias("root_2")), ["root_1", "root_2"], "left_anti"
        ))
        few = rest.where(F.col("n_1") * F.col("n_2") <= FEW_PAIRS)
        placed = core.select("p", _cell(side, dims).alias("cell"))
        compared = (
            few.select("root_1", "root_2", "cell_1", "cell_2")
            .join(_renamed(placed, "_1", "p", "cell"), "cell_1")
            .join(_renamed(placed, "_2", "p", "cell"), "cell_2")
            .where(_distance("p_1", "p_2", dims) <= radius)
            .select(F.col("root_1").alias("a"), F.col("root_2").alias("b"))
            .distinct()
        )
        found = cut_lineage(found.unionByName(compared))
        links = links.unionByName(found)
        many = rest.where(F.col("n_1") * F.col("n_2") > FEW_PAIRS).join(
            found.select(F.col("a").alias("root_1"), F.col("b").alias("root_2")), ["root_1", "root_2"], "left_anti"
        )
        many = cut_lineage(many.select("root_1", "root_2", "cell_1", "cell_2"))
        if many.isEmpty():
            return links.distinct()
        # Halve the cells that are still open along every axis.
        wanted = many.select(F.col("cell_1").alias("cell")).unionByName(many.select(F.col("cell_2").alias("cell")))
        parts = cut_lineage(
            core.select("p", _cell(side, dims).alias("cell"), _cell(side / 2, dims).alias("part"))
            .join(cut_lineage(wanted.distinct()), "cell", "left_semi")
            .groupBy("cell", "part")
            .agg(*_box(dims))
        )
        first, second = (_renamed(parts, suffix, "cell", "part", "n", "low", "high") for suffix in ("_1", "_2"))
        pairs = many.join(first, "cell_1").join(second, "cell_2").drop("cell_1", "cell_2").withColumnsRenamed(
            {"part_1": "cell_1", "part_2": "cell_2"}
        )
        side /= 2


def density_clusters(points: DataFrame, radius: float, least: int, dims: int = 3) -> DataFrame:
    """``(id, kind, cluster)`` for every row of ``points(id, p)``, with unique ids and ``dims`` finite coordinates.

    ``kind`` is ``core``, ``border`` (not core, but close to a core point) or ``noise``.
    ``cluster`` is the smallest id among the cluster's core points.  A border point joins the
    cluster of its nearest core point, ties to the smaller id; noise has none.  Points at the
    same place count one by one.  Coordinates may reach 2**60 radii.

    A place with very many points is never paired with itself.  Its points are compared only
    with the fewer than ``least`` points of each thinly filled cell around it, and only where
    the radius cuts the cell.
    """
    if radius <= 0 or least < 1:
        raise ValueError("the radius must be positive and the least count at least 1")
    side = radius / math.sqrt(dims) * (1 - _SLACK)
    placed = cut_lineage(points.select("id", "p", _cell(side, dims).alias("cell")))
    cells = cut_lineage(placed.groupBy("cell").agg(*_box(dims)))
    placed = cut_lineage(placed.join(cells.select("cell", (F.col("n") >= least).alias("dense")), "cell"))
    thin = placed.where(~F.col("dense")).select("id", "p", "cell")
    counted = cut_lineage(_counted(thin, placed, cells, radius, least, dims))
    core = cut_lineage(
        placed.where("dense").select("id", "p", "cell").unionByName(thin.join(counted, "id", "left_semi").select("id", "p", "cell"))
    )
    core_cells = cut_lineage(
        core.groupBy("cell").agg(F.min("id").alias("root"), F.min_by("p", "id").alias("first"), *_box(dims))
    )
    links = cut_lineage(_links(core.select("p"), core_cells, radius, side, dims))
    joined = connected_components(core_cells.select(F.col("root").alias("id")), links)
    clusters = cut_lineage(
        core_cells.join(joined.select(F.col("id").alias("root"), F.col("component").alias("cluster")), "root")
        .select("cell", "cluster", "low", "high")
    )

    others = cut_lineage(thin.join(counted, "id", "left_anti"))
    candidates = _renamed(core, "_2", "id", "p", "cell").withColumnRenamed("cell_2", "cell")
    borders = cut_lineage(
        _with_near_cells(others.withColumnRenamed("cell", "own"), "own", clusters, dims)
        .drop("own")
        .where(_least_distance(("p", "p"), ("low", "high"), dims) <= radius)
        .join(candidates, "cell")
        .withColumn("away", _distance("p", "p_2", dims))
        .where(F.col("away") <= radius)
        .groupBy("id")
        .agg(F.min(F.struct("away", "id_2", "cluster")).alias("nearest"))
        .select("id", F.col("nearest.cluster").alias("cluster"))
    )
    return (
        core.join(clusters, "cell").select("id", F.lit("core").alias("kind"), "cluster")
        .unionByName(borders.select("id", F.lit("border").alias("kind"), "cluster"))
        .unionByName(
            others.join(borders, "id", "left_anti").select("id", F.lit("noise").alias("kind"), F.lit(None).cast("long").alias("cluster"))
        )
    )
