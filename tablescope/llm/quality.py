"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a dozen shares and averages.  Each has a lookup table over its bins,
learned by cyclic boosting: round after round, every feature in turn fits a shallow tree to
what the model still gets wrong and adds a small part of it to its table.  The pairs of
features that explain most of the rest then get tables over two bins each.  A score is the sum
of the entries a text falls into, so every prediction can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.text import SEPARATOR, row_runs, words_of

FEATURES = (
    "words", "word_length", "repeated_next", "distinct_words", "upper", "digits", "stops",
    "symbols", "line_breaks", "blanks", "other_letters", "commonest_symbol",
)
#: Labelled texts used for fitting, in expectation.
FIT_ROWS = 12_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:'"])
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows x ``FEATURES``; an empty text has all features 0."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), size)
    each = np.bincount(row * 256 + data, minlength=rows * 256).reshape(rows, 256).astype(float)
    n = np.maximum(size, 1)
    share = lambda mask: each[:, mask].sum(1) / n
    hashes, start, at = words_of(data, offsets)
    words = np.diff(at)
    owner = np.repeat(np.arange(rows), words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    w = np.maximum(words, 1)
    # Capital letters beyond ASCII: the second byte of U+00C0 to U+00DE.
    wide = np.zeros(len(data), bool)
    wide[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return np.stack(
        [
            np.log1p(words),
            (size - each[:, SEPARATOR].sum(1)) / w,
            np.bincount(owner[again], minlength=rows) / w,
            np.bincount(owner[order][first], minlength=rows) / w,
            share(_UPPER) + np.bincount(row[wide], minlength=rows) / n,
            share(_DIGIT),
            share(_STOP),
            share(_SYMBOL),
            each[:, 10] / w,
            share(SEPARATOR),
            each[:, 128:].sum(1) / n,
            each[:, _SYMBOL].max(1) / w,
        ],
        1,
    )


@dataclass
class QualityModel:
    """Bin edges and additive tables; ``pairs`` maps two feature numbers to a square table."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)]

    def coarse(self, feature: int, bins: np.ndarray) -> np.ndarray:
        """The feature's place in a pair table, which spreads the bins that the feature has over its rows."""
        return bins * PAIR_BINS // max(len(self.edges[feature]) + 1, PAIR_BINS)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, bins = np.full(len(x), self.base), self.bins(x)
        for b, table in zip(bins, self.tables, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse(i, bins[i]), self.coarse(j, bins[j])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def shallow_tree(push: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A step function over bins with up to ``2**depth`` steps, fitted to push / weight."""
    out = np.full(len(push), push.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(push) < 2:
        return out
    p, w = np.cumsum(push)[:-1], np.cumsum(weight)[:-1]
    gain = p**2 / (w + 1.0) + (push.sum() - p) ** 2 / (weight.sum() - w + 1.0)
    cut = int(gain.argmax()) + 1
    return np.concatenate(
        [shallow_tree(push[:cut], weight[:cut], depth - 1), shallow_tree(push[cut:], weight[cut:], depth - 1)]
    )


def fit_tables(x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.15) -> QualityModel:
    """Cyclic boosting of one table per feature, then of tables for the most telling pairs."""
    prior = (y.sum() + 1.0) / (len(y) + 2.0)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else c for c in x.T]
    model = QualityModel(np.log(prior / (1 - prior)), edges, [np.zeros(BINS) for _ in edges])
    if not len(y) or y.min() == y.max():
        return model
    bins, total = model.bins(x), np.full(len(y), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, b in enumerate(bins):
            push, weight = residual()
            step = rate * shallow_tree(
                np.bincount(b, push, minlength=BINS), np.bincount(b, weight, minlength=BINS)
            )
            model.tables[i] += step
            total += step[b]
    coarse, cells = [model.coarse(i, b) for i, b in enumerate(bins)], PAIR_BINS**2
    push, weight = residual()
    gains = {}
    for i, j in combinations(range(len(bins)), 2):
        cell = coarse[i] * PAIR_BINS + coarse[j]
        p, w = np.bincount(cell, push, minlength=cells), np.bincount(cell, weight, minlength=cells)
        gains[i, j] = (p**2 / (w + 1.0)).sum()
    for pair in sorted(gains, key=lambda k: (-gains[k], k))[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            push, weight = residual()
            cell = coarse[i] * PAIR_BINS + coarse[j]
            p = np.bincount(cell, push, minlength=cells).reshape(table.shape)
            w = np.bincount(cell, weight, minlength=cells).reshape(table.shape)
            # One cut of the first feature, then a tree over the second on either side.
            left, right = p.sum(1).cumsum()[:-1], w.sum(1).cumsum()[:-1]
            gain = left**2 / (right + 1.0) + (p.sum() - left) ** 2 / (w.sum() - right + 1.0)
            cut = int(gain.argmax()) + 1
            step = np.empty_like(table)
            step[:cut] = shallow_tree(p[:cut].sum(0), w[:cut].sum(0))
            step[cut:] = shallow_tree(p[cut:].sum(0), w[cut:].sum(0))
            table += rate * step
            total += rate * step[coarse[i], coarse[j]]
    return model


def _described(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for first, data, offsets in row_runs(batch.column("text"), rows=2048):
        yield first, describe(data, offsets)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` whose id has a ``quality`` of 0 or 1 in ``labels``.

    About ``FIT_ROWS`` labels are drawn by a hash of their id.  Null qualities and ids are
    skipped.  Without labels, or with one kind only, the model gives everything the same score.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003)
    drawn = usable.where(draw < FIT_ROWS / max(usable.count(), 1)).select("doc_id", "quality").distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in _described(batch):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("quality").slice(first, len(x)).cast(pa.int32()),
                        pa.array(list(x), pa.list_(pa.float64())),
                    ],
                    ["y", "x"],
                )

    rows = sorted(map(tuple, sample.mapInArrow(run, "y int, x array<double>").collect()))
    x = np.array([r[1] for r in rows]).reshape(len(rows), len(FEATURES))
    return fit_tables(x, np.array([r[0] for r in rows], float))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: the probability of label 1.

    Whole texts are read; null counts as empty, and empty texts are scored like any other.
    """
    out = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in _described(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(x)), pa.array(model.score(x))], out.names
                )

    return docs.select("doc_id", "text").mapInArrow(run, out)
