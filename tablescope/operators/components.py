"""Connected components by hooking every component onto its smallest neighbour.

Each round, every component that still has an edge to another component points to the
smallest component id among its neighbours.  Following those pointers ids only decrease,
except for pairs that picked each other, whose smaller id becomes the root, so the pointers
form trees rooted at their smallest id.  Pointer jumping takes every component to its root,
edges are relabelled to roots, and edges inside a component disappear.  Every component
with a neighbour merges with at least one other, so the number of components at least
halves each round and the rounds are O(log V).  Each round is cut from the lineage by a
reliable checkpoint, so the plan does not grow and a lost executor does not replay earlier
rounds.  Once the edges between components fit easily into one task, a single task joins what
is left, which saves the last rounds and their jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.session import cut_lineage, cut_lineage_counting, shuffled

#: Edges that one task joins without further rounds.
FEW_EDGES = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, smallest)``: every end of the edges with the smallest id that it can reach."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends.reshape(2, -1)
    label = np.arange(len(ids))
    while (label[left] != label[right]).any():
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while (label[label] != label).any():
            label = label[label]
    return ids, ids[label]


def _roots_in_one_task(links: DataFrame) -> DataFrame:
    """``(c, p)``: the root of every component at an end of ``links(ca, cb)``."""
    kind = links.schema["ca"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ends = [table.column(c).to_numpy() for c in ("ca", "cb")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, table.schema.field("ca").type) for v in smallest_reachable(*ends)], ["c", "p"]
        )

    return links.coalesce(1).mapInArrow(run, T.StructType([T.StructField("c", kind), T.StructField("p", kind)]))


def root_components(parent: DataFrame, max_jumps: int = 64) -> DataFrame:
    """Follow ``parent(c, p)`` pointers to their roots by pointer jumping.

    Each jump replaces a pointer by its pointer's pointer, halving every path, so the number
    of jumps is logarithmic in the longest chain.  Roots point to themselves.  Every jump is
    written to the checkpoint folder, so no step is ever recomputed through earlier ones.
    """
    current = cut_lineage(parent.select("c", "p"))
    for _ in range(max_jumps):
        up = current.select(F.col("c").alias("p"), F.col("p").alias("pp"))
        target = F.coalesce(F.col("pp"), F.col("p"))
        jumped, changed = cut_lineage_counting(
            current.join(shuffled(up), "p", "left").select(
                "c", target.alias("p"), (target != F.col("p")).alias("moved")
            ),
            F.col("moved"),
        )
        current = jumped.select("c", "p")
        if changed == 0:
            return current
    raise RuntimeError(f"pointer jumping did not converge in {max_jumps} jumps")


def _relabelled(labels: DataFrame, roots: DataFrame) -> DataFrame:
    """``labels(id, component)`` with every component replaced by its root in ``roots(c, p)``."""
    to_root = roots.select(F.col("c").alias("component"), F.col("p").alias("root"))
    return labels.join(shuffled(to_root), "component", "left").select(
        "id", F.coalesce("root", "component").alias("component")
    )


def connected_components(
    vertices: DataFrame, pairs: DataFrame, max_rounds: int = 64, few_edges: int = FEW_EDGES
) -> DataFrame:
    """``(id, component)`` for every row of ``vertices(id)`` over undirected ``pairs(a, b)``.

    ``component`` is the smallest id reachable from the vertex, itself included, so an
    isolated vertex is its own component.  Rounds end when at most ``few_edges`` edges are left.
    """
    links, remaining = cut_lineage_counting(
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("ca"), F.greatest("a", "b").alias("cb"))
        .distinct(),
        F.lit(True),
    )
    labels = cut_lineage(vertices.select("id", F.col("id").alias("component")).distinct())
    for _ in range(max_rounds):
        if remaining == 0:
            return labels
        if remaining <= few_edges:
            return cut_lineage(_relabelled(labels, _roots_in_one_task(links)))
        offers = links.select(F.col("ca").alias("c"), F.col("cb").alias("o")).unionByName(
            links.select(F.col("cb").alias("c"), F.col("ca").alias("o"))
        )
        picks = offers.groupBy("c").agg(F.min("o").alias("o"))
        back = picks.select(F.col("c").alias("o"), F.col("o").alias("oo"))
        parent = picks.join(shuffled(back), "o", "left").select(
            "c",
            F.when((F.col("oo") == F.col("c")) & (F.col("c") < F.col("o")), F.col("c"))
            .otherwise(F.col("o"))
            .alias("p"),
        )
        roots = root_components(parent)
        labels = cut_lineage(_relabelled(labels, roots))
        ra = roots.select(F.col("c").alias("ca"), F.col("p").alias("ra"))
        rb = roots.select(F.col("c").alias("cb"), F.col("p").alias("rb"))
        moved = links.join(shuffled(ra), "ca", "left").join(shuffled(rb), "cb", "left").select(
            F.coalesce("ra", "ca").alias("x"), F.coalesce("rb", "cb").alias("y")
        )
        links, remaining = cut_lineage_counting(
            moved.where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("ca"), F.greatest("x", "y").alias("cb"))
            .distinct(),
            F.lit(True),
        )
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
