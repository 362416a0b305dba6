"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each code position a binary classifier over
hashed byte trigrams predicts on which side a text stands.  A text takes the language whose
codeword loses least over all positions, each position weighted by how reliable its classifier
was in training; one wrong classifier therefore does not decide.  When the best two codewords
are nearly level, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.text import row_runs

FEATURES = 4096
#: Labelled texts used for fitting, in expectation, per language and in total.
FIT_ROWS_PER_LANGUAGE = 600
FIT_ROWS = 4000
#: A text whose two best languages are closer in probability than this is ambiguous.
LEVEL = 0.05
UNDETERMINED = "und"

#: ASCII letters in lower case, other ASCII as blanks, bytes of other characters as they are.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``codes`` is languages x bits, ``weights`` features x bits; ``trust`` weighs the bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(language index, probability, ambiguous)`` of each row of bit margins."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        odds /= odds.sum(1, keepdims=True)
        best, top = odds.argmax(1), np.sort(odds, 1)
        level = top[:, -1] - top[:, -2] < LEVEL if odds.shape[1] > 1 else np.zeros(len(best), bool)
        return best, odds.max(1), level


def trigram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows x ``FEATURES``: the share of every hashed trigram among a row's trigrams."""
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, FEATURES), np.float32)
    b = _FOLD[data]
    code = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    code >>= np.uint32(20)
    sizes = np.maximum(np.diff(offsets) - 2, 0)
    row = np.repeat(np.arange(rows), np.diff(offsets))[: len(code)]
    whole = np.arange(len(code)) < offsets[1:][row] - 2  # not across the end of a row
    counts = np.bincount(row[whole] * FEATURES + code[whole], minlength=rows * FEATURES)
    return (counts.reshape(rows, FEATURES) / np.maximum(sizes, 1)[:, None]).astype(np.float32)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """Classes x bits of +1 and -1: every split of up to 5 classes, else the widest of 50 draws."""
    if classes == 1:
        return np.ones((1, 1))
    if classes <= 5:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where(splits[None] >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    draws = [rng.choice([-1.0, 1.0], (classes, bits)) for _ in range(50)]
    return max(draws, key=lambda c: -np.max(c @ c.T - bits * np.eye(classes)))


def fit_bits(shares: np.ndarray, truth: np.ndarray, codes: np.ndarray, steps: int = 120):
    """Logistic regressions for all bits at once: ``(weights, bias, trust)``."""
    spread = shares.std(0) + 1e-4
    x = (shares / spread).astype(np.float32)
    target = codes[truth].astype(np.float32)
    w = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    bias = np.zeros(codes.shape[1], np.float32)
    balance = (1.0 / np.bincount(truth, minlength=len(codes))[truth]).astype(np.float32)
    balance = (balance / balance.sum())[:, None]
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        pull = -target / (1 + np.exp(np.clip(target * (x @ w + bias), -30, 30))) * balance
        g = x.T @ pull + 1e-4 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        bias -= 0.5 * pull.sum(0)
    right = ((x @ w + bias) * target > 0).astype(np.float64)
    trust = np.maximum((right * balance).sum(0) - 0.5, 0.01)
    return w / spread[:, None], bias, trust / trust.max()


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without text or lang are skipped.

    All rows are counted; the classifiers are fitted on a sample of about
    ``FIT_ROWS_PER_LANGUAGE`` texts of each language (fewer if ``FIT_ROWS`` would be exceeded),
    drawn by a hash of id and text.  With nothing labelled the model knows no language.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.ones((0, 1)), np.zeros((FEATURES, 1)), np.zeros(1), np.ones(1))
    share = min(FIT_ROWS_PER_LANGUAGE, max(1, FIT_ROWS // len(names)))
    quota = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, share / sizes[n]))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / F.lit(1_000_003)
    number = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, i)])
    sample = usable.where(draw < quota[F.col("lang")]).select("text", number[F.col("lang")].alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_runs(batch.column("text"), rows=128):
                shares = trigram_shares(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("y").slice(first, len(shares)),
                        pa.array([s.astype(np.float16).tobytes() for s in shares], pa.binary()),
                    ],
                    ["y", "x"],
                )

    rows = sample.mapInArrow(run, "y int, x binary").collect()
    rows.sort(key=lambda r: (r["y"], bytes(r["x"])))
    truth = np.array([r["y"] for r in rows], np.int64)
    kept = np.unique(truth)  # a rare language may have drawn no text
    if not len(kept):
        kept, truth = np.array([0]), np.array([0])
        shares = np.zeros((1, FEATURES), np.float32)
    else:
        shares = np.stack([np.frombuffer(r["x"], np.float16) for r in rows]).astype(np.float32)
    codes = codewords(len(kept))
    weights, bias, trust = fit_bits(shares, np.searchsorted(kept, truth), codes)
    return LanguageModel([names[i] for i in kept], codes, weights, bias, trust)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs(doc_id, text)``.

    Whole texts are read.  A null text or one without a letter is ``und`` with score 0 and not
    ambiguous; so is every text under a model that knows no language.  Other columns are not read.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)
    out = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("ambiguous", T.BooleanType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_runs(batch.column("text"), rows=128):
                n = len(offsets) - 1
                letters = batch.column("letters").slice(first, n).to_numpy(zero_copy_only=False)
                letters = letters.astype(bool) & bool(model.languages)
                best, score, level = np.full(n, -1), np.zeros(n), np.zeros(n, bool)
                if letters.any():
                    margins = trigram_shares(data, offsets) @ model.weights + model.bias
                    best, score, level = model.decide(margins)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        pa.array(languages[np.where(letters, best, -1)], pa.string()),
                        pa.array(np.where(letters, score, 0.0)),
                        pa.array(level & letters),
                    ],
                    out.names,
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", lettered).mapInArrow(run, out)
