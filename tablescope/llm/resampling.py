"""Drawing documents that resemble a target corpus, by the importance of their word n-grams.

N-grams are hashed into buckets.  A bucket's gain says how much more often the target uses it
than the corpus does; a document's weight is the mean gain of its n-grams.  Adding Gumbel noise
to the weights and taking the highest scores draws documents without replacement, each with a
probability that follows its weight.

Within a run of texts, equal n-grams are found with an open-addressed hash table in numpy:
occurrences probe for their slot by xxhash64 and compare bytes with the slot's owner, so a
hash collision cannot merge two n-grams.  Buckets and gains are then looked up once per slot and
gathered by the occurrences' slots.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.text import row_runs
from tablescope.session import cut_lineage

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)

#: Bytes that belong to words once A to Z are in lower case: 0-9, a-z and all beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _turn(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


class Grams:
    """The word n-grams of a run of texts: where each lies in a buffer of words joined by blanks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int) -> None:
        inside = _IN_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        of_row = np.zeros(len(data) + 1, np.int64)
        np.cumsum(begins, out=of_row[1:], dtype=np.int64)
        #: Words before each row, with one more entry than there are rows.
        self.words_before = of_row[offsets]
        letters = np.flatnonzero(inside)
        word = of_row[letters + 1] - 1
        total = int(of_row[-1])
        size = np.bincount(word, minlength=total)
        start = np.cumsum(size + 1) - size - 1
        self.text = np.full(int(size.sum()) + total + 8, 0x20, np.uint8)
        self.text[np.arange(len(letters)) + word] = _LOWER[data[letters]]
        #: The eight bytes from every place on, as one number.
        self.eight = np.ndarray(max(len(self.text) - 7, 0), "<u8", self.text, strides=(1,))

        row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words_before))
        left = self.words_before[1:][row] - np.arange(total)
        starts, lengths, rows = [], [], []
        for words in range(1, width + 1):
            first = np.flatnonzero(left >= words)
            last = first + words - 1
            starts.append(start[first])
            lengths.append(start[last] + size[last] - start[first])
            rows.append(row[first])
        self.start, self.length, self.row = map(np.concatenate, (starts, lengths, rows))

    def bytes_from(self, grams: np.ndarray, at: int) -> np.ndarray:
        """Up to eight bytes of each n-gram from byte ``at`` on; what lies beyond its end is 0."""
        left = np.minimum(self.length[grams] - at, 8).astype(np.uint64)
        return self.eight[self.start[grams] + at] & (~np.uint64(0) >> (np.uint64(64) - left * np.uint64(8)))

    def hashes(self) -> np.ndarray:
        """The xxhash64 of every n-gram, computed for all of them at once unless they are long."""
        length = self.length
        h = _P5 + length.astype(np.uint64)
        for at in (0, 8, 16):
            some = np.flatnonzero((length >= at + 8) & (length < 32))
            if not len(some):
                break
            lane = _turn(self.eight[self.start[some] + at] * _P2, 31) * _P1
            h[some] = _turn(h[some] ^ lane, 27) * _P1 + _P4
        done = length & ~7
        some = np.flatnonzero((length & 4 > 0) & (length < 32))
        lane = self.eight[(self.start + done)[some]] & np.uint64(0xFFFFFFFF)
        h[some] = _turn(h[some] ^ (lane * _P1), 23) * _P2 + _P3
        done = length & ~3
        for i in range(3):
            some = np.flatnonzero((length & 3 > i) & (length < 32))
            h[some] = _turn(h[some] ^ (self.text[(self.start + done)[some] + i] * _P5), 11) * _P1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
        long = np.flatnonzero(length >= 32)
        if len(long):
            import xxhash

            h[long] = [xxhash.xxh64_intdigest(self.one(i)) for i in long]
        return h

    def one(self, gram: int) -> bytes:
        return self.text[self.start[gram] : self.start[gram] + self.length[gram]].tobytes()

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the n-grams ``a`` and ``b`` have the same bytes, pair by pair."""
        same = self.length[a] == self.length[b]
        at, left = 0, np.flatnonzero(same)
        while len(left):
            same[left] = self.bytes_from(a[left], at) == self.bytes_from(b[left], at)
            at += 8
            left = left[same[left] & (self.length[a[left]] > at)]
        return same


def intern(grams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """``(slot of every occurrence, an occurrence for every slot)``; equal n-grams share a slot.

    Slots that nothing uses are left out of the numbering.
    """
    keys, n = grams.hashes(), len(grams.start)
    last = (1 << max(2 * n, 2).bit_length()) - 1
    owner = np.full(last + 1, -1, np.int64)
    place = (keys & np.uint64(last)).astype(np.int64)
    # Occurrences with equal keys take the same steps, so they meet at every slot they try.
    looking = np.arange(n)
    while len(looking):
        at = place[looking]
        free = owner[at] < 0
        owner[at[free]] = looking[free]
        held = owner[at]
        found = keys[held] == keys[looking]
        found[found] = grams.equal(looking[found], held[found])
        looking = looking[~found]
        place[looking] = (place[looking] + 1) & last
    used = np.flatnonzero(owner >= 0)
    number = np.empty(last + 1, np.int64)
    number[used] = np.arange(len(used))
    return number[place], owner[used]


def _buckets(grams: Grams, owners: np.ndarray, buckets: int) -> np.ndarray:
    return np.array([zlib.crc32(grams.one(i)) for i in owners], np.int64) % buckets


def count_buckets(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many n-grams of all rows of ``texts(text)`` fall into each bucket.

    Every task adds up its own counts first; the driver gets one number per bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in row_runs(batch.column("text")):
                grams = Grams(data, offsets, width)
                slots, owners = intern(grams)
                counts = np.bincount(slots, minlength=len(owners))
                np.add.at(total, _buckets(grams, owners, buckets), counts)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus.

    Every bucket counts once more than it occurs, so one that is missing on a side has a share too.
    """
    n = len(corpus)
    in_corpus, in_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the mean gain of each document's n-grams, rounded down."""
    out = T.StructType(
        [docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight"))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in row_runs(batch.column("text")):
                grams, rows = Grams(data, offsets, width), len(offsets) - 1
                slots, owners = intern(grams)
                gain = gains[_buckets(grams, owners, len(gains))][slots]
                features = np.bincount(grams.row, minlength=rows)
                total = np.zeros(rows, np.int64)
                np.add.at(total, grams.row, gain)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, rows), pa.array(np.diff(grams.words_before)),
                        pa.array(features), pa.array(total // np.maximum(features, 1)),
                    ],
                    out.names,
                )

    return docs.select("doc_id", "text").mapInArrow(run, out)


def with_draw(weighed: DataFrame, seed: int, percent: int, least_words: int) -> DataFrame:
    """Add ``score``, and ``rank`` for the ``percent`` of documents with the highest scores.

    Scores are whole numbers from a narrow range, so a table of how often each occurs stays small
    however many documents there are.  It gives the ranks at which a score begins; only documents
    within the draw are then ordered among those of the same score.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    digits = F.substring(F.sha2(F.encode(key, "UTF-8"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))

    counts = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = counts.select(
        F.col("score").alias("drawn_score"),
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("wanted"),
    ).where("above < wanted")
    long_enough = F.when(F.col("n_words") >= least_words, F.col("score"))
    placed = scored.join(F.broadcast(cut_lineage(begins)), long_enough == F.col("drawn_score"), "left")
    inside = placed.where("above is not null")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = inside.withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    rest = placed.where("above is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(*scored.columns, "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    width: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text)``.

    Features are all runs of 1 to ``width`` words; words are runs of letters, digits and
    characters beyond ASCII, with A to Z in lower case.  ``rank`` counts 1, 2, 3 ... through the
    drawn documents: ``percent`` of those with at least ``least_words`` words, rounded down, by
    falling score and then rising id.  It is null for all others.

    Null and empty texts have no features and weight 0.  The noise depends on ``seed`` and
    ``doc_id`` alone; repeated rows share their score and take ranks next to each other.  An empty
    ``target(text)`` gives rare n-grams the higher gains.  Other columns are not read.
    """
    gains = bucket_gains(count_buckets(docs, width, buckets), count_buckets(target, width, buckets))
    return with_draw(weigh(docs, gains, width), seed, percent, least_words)
