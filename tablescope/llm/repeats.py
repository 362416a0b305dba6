"""Removing byte strings that occur more than once in a collection of documents.

A window is any run of ``LENGTH`` bytes of one document.  Among the first ``REACH`` places of a
window, the one whose next few bytes hash lowest is its *anchor*; equal windows have equal
anchors, and neighbouring windows mostly share one, so there is an anchor only every hundred
bytes or so.  The bytes behind an anchor that all of its windows hold are its *core*.

1. Anchors whose core occurs once are done: none of their windows repeats.
2. An anchor whose whole surroundings occur again is done too: all of its windows repeat.
3. What is left lies at the ends of repeated passages.  The suffixes that start at these anchors
   are sorted by deep-shallow sorting, as are the bytes before them read backwards.  Neighbours
   in the two orders tell how far strings agree to either side, and so exactly which windows
   repeat.

Cores with very many different surroundings are not gathered for sorting: their windows are
counted by digest instead, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.suffixes import deep_shallow_sort
from tablescope.llm.text import mix, row_runs, string_buffers
from tablescope.session import cut_lineage

LENGTH, REACH = 400, 200
#: Suffixes sorted together, and the most different surroundings of one core that are sorted.
SORTED_TOGETHER, MOST_SURROUNDINGS = 20_000, 20_000
#: Bytes of found places or spans that are sent to every task; beyond that documents are shuffled.
BROADCAST_BYTES = 48 << 20

_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, reach: int):
    """``(row, anchor, first, last)``: the anchors of a run of rows and their windows' starts.

    Positions count from the start of the run.
    """
    n = len(data)
    empty = np.empty(0, np.int64)
    if not (np.diff(offsets) >= length).any():
        return empty, empty, empty, empty
    # Hashes of 2, 4, 8 and 16 bytes from every position.
    h, step, factor = _VALUE[data], 1, 0x9E3779B97F4A7C15
    for _ in range(4):
        h[: n - step] = h[: n - step] * np.uint64(factor) + h[step:]
        step, factor = 2 * step, factor * factor % (1 << 64)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h &= np.uint64(0xFFFFFFFF00000000)
    h |= np.arange(n, dtype=np.uint64)
    # The smallest of every ``reach`` in a row: from running minima to both sides of block edges.
    blocks = -(-n // reach)
    padded = np.full((blocks, reach), np.iinfo(np.uint64).max, np.uint64)
    padded.reshape(-1)[:n] = h
    ahead = np.minimum.accumulate(padded, axis=1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = np.minimum(behind[: n - reach + 1], ahead[reach - 1 : n]) & np.uint64(0xFFFFFFFF)
    anchor = anchor.astype(np.int64)
    change = np.zeros(n + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(change, offsets[:-1][long], 1)
    np.add.at(change, offsets[1:][long] - length + 1, -1)
    whole = np.cumsum(change)[: len(anchor)] > 0
    starts = np.flatnonzero(whole)
    anchor = anchor[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    return np.searchsorted(offsets, first, side="right") - 1, anchor[new], first, last


def repeated_windows(
    before: list[bytes], after: list[bytes], least: np.ndarray, most: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For every anchor the smallest and largest distance from it at which a repeated window starts.

    ``before`` holds the bytes before each anchor, last one first, and ``after`` those from it on.
    Windows start ``least`` to ``most`` bytes before their anchor.  Anchors without a repeated
    window get (-1, -1).
    """
    size = len(before)
    low, high = np.full(size, -1), np.full(size, -1)
    forward, agree_after = deep_shallow_sort(after)
    backward, agree_before = deep_shallow_sort(before)
    ahead, behind = np.empty(size, np.int64), np.empty(size, np.int64)
    for distance in range(int(least.min()), int(most.max()) + 1):
        own = np.flatnonzero((least <= distance) & (distance <= most))
        if len(own) < 2:
            continue
        # Strings in one class agree on as many bytes as the window has on that side.
        ahead[forward] = np.cumsum(agree_after < length - distance)
        behind[backward] = np.cumsum(agree_before < distance)
        _, which, count = np.unique(ahead[own] * (size + 1) + behind[own], return_inverse=True, return_counts=True)
        again = own[count[which] > 1]
        low[again] = np.where(low[again] < 0, distance, low[again])
        high[again] = distance
    return low, high


def _with_key(docs: DataFrame) -> DataFrame:
    """A digest of id and text names a document, so repeated ids and null ids do no harm."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text")
    )


def _join_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Documents with packed ``places``; shuffled only if the places are too many to send around."""
    size = places.agg(F.sum(F.octet_length("places") + 64)).first()[0] or 0
    return docs.join(F.broadcast(places) if size <= BROADCAST_BYTES else places, "doc", how)


def _packed(rows: DataFrame, *columns: str, merge: bool = False) -> DataFrame:
    """``(doc, places)``: all rows of a document as little-endian 64-bit numbers, one after another.

    With ``merge`` the rows are spans, and only the maximal runs that they cover are packed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            fields = [f.to_numpy(zero_copy_only=False) for f in places.values.flatten()]
            table, bounds = np.stack(fields, 1).astype(np.int64), places.offsets.to_numpy()
            parts = [table[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            packed = [(merge_spans(p) if merge else p).tobytes() for p in parts]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(packed, pa.binary())], ["doc", "places"])

    gathered = rows.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return cut_lineage(gathered.mapInArrow(run, "doc long, places binary"))


def find_repeats(docs: DataFrame, length: int = LENGTH, reach: int = REACH) -> DataFrame:
    """``(doc, start, end)``: byte spans whose every byte lies in a window that occurs again.

    Spans of a document may overlap.  ``docs`` has the columns that :func:`_with_key` gives.
    """
    core = length - reach + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for at, data, offsets in row_runs(batch.column("text")):
                row, anchor, first, last = find_anchors(data, offsets, length, reach)
                raw = memoryview(data.tobytes())
                cores = np.fromiter((digest(raw[a : a + core]) for a in anchor.tolist()), np.uint64, len(anchor))
                ends = zip(first.tolist(), (last + length).tolist(), anchor.tolist(), strict=True)
                around = np.fromiter((digest(raw[a:b], c - a) for a, b, c in ends), np.uint64, len(anchor))
                base = offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").take(pa.array(row + at)),
                        *(pa.array((v - base).astype(np.int32)) for v in (anchor, first, last)),
                        pa.array(cores.view(np.int64)), pa.array(around.view(np.int64)),
                    ],
                    ["doc", "anchor", "first", "last", "core", "around"],
                )

    found = cut_lineage(
        docs.select("doc", "text").mapInArrow(
            anchors, "doc long, anchor int, first int, last int, core long, around long"
        )
    )
    # Written first: Spark can split a join's frequent keys only if both sides come straight from a table.
    again = cut_lineage(found.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core"))
    shared = cut_lineage(found.join(again, "core"))
    # Everything around the anchor occurs again: every one of its windows does.
    classes = shared.groupBy("core", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "anchor", "first", "last")).alias("one")
    )
    classes = cut_lineage(classes)
    whole = shared.join(classes.where("n > 1").select("core", "around"), ["core", "around"]).select(
        "doc", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end")
    )
    cores = classes.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    open_ends = cut_lineage(
        classes.join(cores.where("kinds > 1 and least = 1"), "core").select(
            "core", "kinds", (F.col("n") == 1).cast("int").alias("single"), "one.*"
        )
    )
    return whole.unionByName(_partly_repeated(docs, open_ends, length, reach))


def _partly_repeated(docs: DataFrame, open_ends: DataFrame, length: int, reach: int) -> DataFrame:
    """Spans of the anchors in ``open_ends`` of whose windows only some may occur again."""
    total = open_ends.count()
    buckets = max(1, -(-total // SORTED_TOGETHER))
    places = _packed(open_ends, "anchor", "first", "last", "core", "kinds", "single")
    columns = "core long, kinds long, single int, doc long, anchor long, least int, most int, before binary, after binary"

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in columns.split(", ")]
        for batch in batches:
            texts, packed, docs = batch.column("text"), batch.column("places"), batch.column("doc").to_pylist()
            for i, doc in enumerate(docs):
                data = string_buffers(texts.slice(i, 1))[0].tobytes()
                own = np.unique(np.frombuffer(packed[i].as_py(), np.int64).reshape(-1, 6), axis=0)
                a, first, last, core, kinds, single = own.T
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(core), pa.array(kinds), pa.array(single.astype(np.int32)),
                        pa.array([doc] * len(own), pa.int64()), pa.array(a),
                        pa.array((a - last).astype(np.int32)), pa.array((a - first).astype(np.int32)),
                        pa.array([data[x:y][::-1] for x, y in zip(first, a, strict=True)], pa.binary()),
                        pa.array([data[x : y + length] for x, y in zip(a, last, strict=True)], pa.binary()),
                    ],
                    names,
                )

    texts = _join_places(docs.select("doc", "text"), places, "inner")
    around = cut_lineage(texts.mapInArrow(surroundings, columns).dropDuplicates(["doc", "anchor"]))

    def sort(table: pa.Table) -> pa.Table:
        least, most = (table.column(c).to_numpy().astype(np.int64) for c in ("least", "most"))
        before, after = (table.column(c).to_pylist() for c in ("before", "after"))
        low, high = repeated_windows(before, after, least, most, length)
        kept = np.flatnonzero((high >= 0) & (table.column("single").to_numpy() == 1))
        anchor = table.column("anchor").to_numpy()[kept]
        return pa.table(
            {
                "doc": table.column("doc").take(pa.array(kept)),
                "start": anchor - high[kept],
                "end": anchor - low[kept] + length,
            }
        )

    few = around.where(F.col("kinds") <= MOST_SURROUNDINGS)
    spans = few.groupBy(F.pmod("core", F.lit(buckets)).alias("bucket")).applyInArrow(
        sort, "doc long, start long, end long"
    )
    many = around.where(F.col("kinds") > MOST_SURROUNDINGS)
    return spans if many.isEmpty() else spans.unionByName(_counted(many, length))


def _counted(around: DataFrame, length: int) -> DataFrame:
    """The same spans by counting the digest of every single window."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, at = row["before"][::-1] + row["after"], len(row["before"])
                away = range(row["least"], row["most"] + 1)
                digests = [xxhash.xxh3_64_intdigest(text[at - d : at - d + length], d) for d in away]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc"]] * len(away), pa.int64()),
                        pa.array([row["anchor"] - d for d in away], pa.int64()),
                        pa.array(np.array(digests, np.uint64).view(np.int64)),
                    ],
                    ["doc", "start", "digest"],
                )

    each = cut_lineage(around.mapInArrow(windows, "doc long, start long, digest long"))
    again = each.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    return each.join(again, "digest").select("doc", "start", (F.col("start") + length).alias("end"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs(doc_id, text)``.

    Texts are taken as UTF-8 bytes.  Every byte is removed that lies in a string of ``length``
    bytes which also starts anywhere else, in the same document or another; overlapping
    occurrences count, and all are judged on the input.  ``spans`` lists the removed runs as
    (start, end), ``kept`` is what remains; it is binary, as a cut may fall inside a character.
    Null and empty texts keep nothing and lose nothing.  Repeated rows are documents of their
    own and so repeat each other.  Other columns are not read.
    """
    keyed = _with_key(docs)
    places = _packed(find_repeats(keyed, length, length // 2), "start", "end", merge=True)
    span = pa.struct([pa.field("start", pa.int64()), pa.field("end", pa.int64())])
    out = T.StructType(
        [
            docs.schema["doc_id"],
            *T._parse_datatype_string(
                "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
            ),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data, bounds = string_buffers(part.column("text"))
                raw, spans, kept = memoryview(data.tobytes()), [], []
                for a, b, packed in zip(bounds[:-1].tolist(), bounds[1:].tolist(), part.column("places"), strict=True):
                    runs = np.frombuffer(packed.as_py() or b"", np.int64).reshape(-1, 2).tolist()
                    spans.append([{"start": x, "end": y} for x, y in runs])
                    edges = [0, *(v for run in runs for v in run), b - a]
                    kept.append(b"".join(raw[a + x : a + y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(np.diff(bounds)),
                        pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary()),
                    ],
                    out.names,
                )

    return _join_places(keyed, places, "left").select("doc_id", "text", "places").mapInArrow(cut, out)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal runs covered by rows of (start, end), in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.column_stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]])
