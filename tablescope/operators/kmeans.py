"""Fitting many k-means models at once: every pass over the data serves all of them.

Restarts and different numbers of clusters advance together.  Each pass measures the distances of
a batch of rows to the centres of all models in one matrix product, adds up the rows of every
cluster within the task, and leaves a sum per cluster to Spark's aggregation.  Models that have
come to rest drop out, so all together take as many passes as the slowest one.

Starting centres come from parallel k-means++ seeding: in a few rounds every model draws rows
with a probability that follows their squared distance from those drawn before, and k of the drawn
rows are picked by their weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rounds of seeding, and rows drawn in each for every centre wanted.
SEED_ROUNDS, DRAWN_PER_CENTRE = 2, 2
#: Rows measured together.
BATCH = 4096


@dataclass
class Fit:
    """One model: its centres and, of the last pass, each cluster's size, sum and sum of squared lengths."""

    k: int
    centres: np.ndarray
    sizes: np.ndarray | None = None
    sums: np.ndarray | None = None
    squares: np.ndarray | None = None
    cost: float = np.inf


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            yield np.column_stack([c.to_numpy() for c in batch.slice(at, BATCH).columns])


def _squared(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    d = (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)
    return np.maximum(d, 0)


def _nearest(x: np.ndarray, models: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every model the nearest centre of each row and the squared distance to it."""
    away, at = _squared(x, np.concatenate(models)), 0
    for centres in models:
        own = away[:, at : at + len(centres)]
        at += len(centres)
        best = own.argmin(1)
        yield best, own[np.arange(len(x)), best]


def measure(features: DataFrame, fits: Sequence[Fit]) -> None:
    """One pass: assign all rows to the nearest centres of every model and keep the clusters' sums."""
    dims, models = len(features.columns), [fit.centres for fit in fits]
    owners = [(m, c) for m, centres in enumerate(models) for c in range(len(centres))]
    first = np.cumsum([0, *(len(centres) for centres in models)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(owners), dims + 3))
        for x in _matrices(batches):
            row = np.column_stack([x, np.ones(len(x)), (x**2).sum(1)])
            for m, (best, away) in enumerate(_nearest(x, models)):
                member = np.zeros((len(models[m]), len(x)))
                member[best, np.arange(len(x))] = 1
                own = total[first[m] : first[m + 1]]
                own[:, :-1] += member @ row
                own[:, -1] += member @ away
        ids = np.arange(len(owners))
        yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, total.T.copy())], names)

    names = ["owner", *(f"s{i}" for i in range(dims + 3))]
    parts = features.mapInArrow(run, ", ".join(["owner long", *(f"{n} double" for n in names[1:])]))
    table = np.zeros((len(owners), dims + 3))
    for row in parts.groupBy("owner").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect():
        table[row["owner"]] = row[1:]
    for m, fit in enumerate(fits):
        own = table[first[m] : first[m + 1]]
        fit.sums, fit.sizes, fit.squares, fit.cost = own[:, :dims], own[:, dims], own[:, dims + 1], own[:, -1].sum()


def _draw(features: DataFrame, drawn: list[np.ndarray], wanted: list[int], seed: int) -> list[np.ndarray]:
    """For every model up to ``wanted`` more rows, likelier the farther they are from those drawn before.

    A row gets a random key that shrinks with its weight; the smallest keys of all tasks are a
    weighted sample, found in one pass.
    """
    dims = len(features.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        kept = [(np.empty(0), np.empty((0, dims))) for _ in drawn]
        for x in _matrices(batches):
            for m, before in enumerate(drawn):
                weight = _squared(x, before).min(1) if len(before) else np.ones(len(x))
                with np.errstate(divide="ignore"):
                    keys = np.concatenate([kept[m][0], rng.exponential(size=len(x)) / weight])
                rows = np.concatenate([kept[m][1], x])
                best = np.argsort(keys, kind="stable")[: wanted[m]]
                best = best[np.isfinite(keys[best])]
                kept[m] = keys[best], rows[best]
        for m, (keys, rows) in enumerate(kept):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), m)), pa.array(keys), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                ["model", "key", "x"],
            )

    order = F.row_number().over(Window.partitionBy("model").orderBy("key", "x"))
    chosen = features.mapInArrow(run, "model long, key double, x array<double>").withColumn("place", order)
    limit = F.get(F.array(*map(F.lit, wanted)), F.col("model").cast("int"))
    more: list[list] = [[] for _ in drawn]
    for row in chosen.where(F.col("place") <= max(wanted)).where(F.col("place") <= limit).orderBy("model", "place").collect():
        more[row["model"]].append(row["x"])
    return [np.concatenate([before, np.array(rows).reshape(-1, dims)]) for before, rows in zip(drawn, more, strict=True)]


def _pick(rows: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ on a few weighted rows; fewer than ``k`` centres if there are no more different rows."""
    chosen: list[int] = []
    away = np.ones(len(rows))
    while len(chosen) < k and (away * weight).sum() > 0:
        share = away * weight
        chosen.append(int(rng.choice(len(rows), p=share / share.sum())))
        away = ((rows[:, None] - rows[chosen][None]) ** 2).sum(-1).min(1)
    return rows[chosen]


def fit_all(features: DataFrame, ks: Sequence[int], max_iter: int, tol: float, seed: int) -> list[Fit]:
    """A fitted model for every number of clusters in ``ks``, repeated numbers being restarts.

    ``features`` has only finite columns of doubles and is read in every pass, so it should be
    persisted.  A model rests when none of its centres moves farther than ``tol``, or after
    ``max_iter`` moves.  A centre that loses all its rows stays.  Sizes, sums and costs are those
    of the final centres.  Without rows models have no centres.
    """
    dims = len(features.columns)
    drawn = _draw(features, [np.empty((0, dims)) for _ in ks], [1] * len(ks), seed)
    if not len(drawn[0]):
        return [Fit(k, np.empty((0, dims)), cost=0.0) for k in ks]
    for step in range(1, SEED_ROUNDS + 1):
        drawn = _draw(features, drawn, [DRAWN_PER_CENTRE * k for k in ks], seed + 7919 * step)
    fits = [Fit(k, rows) for k, rows in zip(ks, drawn, strict=True)]
    measure(features, fits)
    for number, fit in enumerate(fits):
        fit.centres = _pick(fit.centres, fit.sizes, fit.k, np.random.default_rng([seed, number]))
    measure(features, fits)
    moving = list(fits)
    for _ in range(max_iter):
        resting = []
        for fit in moving:
            held = fit.sizes[:, None] > 0
            moved = np.where(held, fit.sums / np.maximum(fit.sizes, 1)[:, None], fit.centres)
            if np.sqrt(((moved - fit.centres) ** 2).sum(1)).max() <= tol:
                resting.append(id(fit))
            else:
                fit.centres = moved
        moving = [fit for fit in moving if id(fit) not in resting]
        if not moving:
            break
        measure(features, moving)
    return fits


def silhouettes(features: DataFrame, fits: Sequence[Fit]) -> list[float]:
    """Each model's mean silhouette over all rows, by squared distances and without pairs of rows.

    The mean squared distance from a row to a cluster follows from the cluster's size, sum and sum of
    squared lengths.  Rows alone in their cluster count 0.
    """
    models = [(fit.centres, fit.sizes, fit.sums, fit.squares) for fit in fits]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(models)), 0
        for x in _matrices(batches):
            rows += len(x)
            each = np.arange(len(x))
            for m, ((best, _), (_, sizes, sums, squares)) in enumerate(
                zip(_nearest(x, [model[0] for model in models]), models, strict=True)
            ):
                away = np.maximum((x**2).sum(1)[:, None] * sizes - 2 * x @ sums.T + squares, 0)
                own = away[each, best] / np.maximum(sizes[best] - 1, 1)
                other = np.where(sizes > 0, away / np.maximum(sizes, 1), np.inf)
                other[each, best] = np.inf
                other = other.min(1)
                most = np.maximum(own, other)
                usable = (sizes[best] > 1) & (most > 0) & np.isfinite(most)
                total[m] += ((other - own)[usable] / most[usable]).sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(models))), pa.array(total), pa.array(np.full(len(models), rows))], ["model", "total", "n"]
        )

    parts = features.mapInArrow(run, "model long, total double, n long").groupBy("model")
    found = {r["model"]: r["total"] / max(r["n"], 1) for r in parts.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()}
    return [found.get(m, 0.0) for m in range(len(fits))]


def cheapest(fits: Sequence[Fit]) -> dict[int, Fit]:
    """The model of lowest cost for every number of clusters."""
    best: dict[int, Fit] = {}
    for fit in fits:
        if fit.k not in best or fit.cost < best[fit.k].cost:
            best[fit.k] = fit
    return best
