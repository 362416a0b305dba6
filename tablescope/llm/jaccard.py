"""Groups of documents whose word shingles overlap: an exact Jaccard join that returns components.

Two sets that link differ in a bounded number D of shingles.  Sets of a size band are therefore
cut by hash into more than D parts: linked sets have equal parts, and only sets with an equal
part can link.  Such sets form *tiles*, in which every pair is first bounded from above by
counting bits of hashed bitmaps; only pairs that may reach the threshold have their sorted
arrays intersected, and pairs that are connected already are skipped.

Equal sets are one node throughout, so exact copies cost nothing.  A part shared by very many
sets is combined task by task before it is shuffled.  Different texts with a common passage can
form very large clusters, so these are told apart once more by their rarest shingles.  Tiles have a
bounded size: what is still large is split into blocks, which are first connected through a few
shared members and then compared only where members are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.llm.joins import join_found
from tablescope.llm.text import mix, row_runs, words_of
from tablescope.operators.components import connected_components
from tablescope.session import cut_lineage

#: A signature with its node, as shuffled: the bucket stands for the rest of the signature.
_ENTRY = np.dtype([("signature", "<u4"), ("node", "<i8")])
#: Signatures handled together when looking for equal parts.
BUCKET_SIGNATURES = 1 << 16
#: Signatures that a task combines before it passes them on; sorting copies them several times.
COMBINED_SIGNATURES = 200_000
#: Shingles of the sets in one block, and members that all blocks of a large tile share.
BLOCK_SHINGLES, SHARED_MEMBERS = 1_500_000, 48

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row: ``(hashes, bounds)``.

    A row with fewer than ``width`` words has its whole sequence as one shingle, a row without
    words none.
    """
    words, _, at = words_of(data, offsets)
    rows, count = len(offsets) - 1, np.diff(at)
    row = np.repeat(np.arange(rows), count)
    place = np.arange(len(words)) - at[row]
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        there = place + i < count[row]
        part = np.zeros_like(words)
        part[: max(len(words) - i, 0)] = words[i:]
        hashes = np.where(there, mix(hashes * _STEP + part + np.uint64(i + 1)), hashes)
    kept = (place + width <= count[row]) | (place == 0)
    hashes, row = hashes[kept], row[kept]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[first], row[first]
    return hashes, np.searchsorted(row, np.arange(rows + 1))


def band_parts(size: int, percent: int) -> tuple[int, int]:
    """``(parts, spare)`` for sets of up to ``size`` shingles, the largest of their band.

    Linked sets differ in at most D = 2 size (100 - percent) / (100 + percent) shingles, so of
    D + 1 + spare parts more than ``spare`` are equal.
    """
    differ = 2 * size * (100 - percent) // (100 + percent)
    if differ == 0:
        return 0, 0
    spare = 2 + (differ // 25 if percent >= 90 else differ * 35 // 100)
    return differ + 1 + spare, spare


def part_signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set's parts, in its own size band and in that of larger partners.

    A set leaves out the ``spare`` parts that say least: those with the fewest shingles, then those
    with the smallest signatures.  Both rules look at the part alone, and linked sets have more than
    ``spare`` equal parts, so the best of these stays in either set.
    """
    n, out = len(hashes), []
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(hashes + _STEP), out=total[1:])
    for top in band_tops(n, percent):
        parts, spare = band_parts(top, percent)
        if not parts:
            continue
        # Hashes are sorted, so a part is a range of them.
        edges = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        own = total[edges[1:]] - total[edges[:-1]]
        own = mix(own + (np.arange(parts, dtype=np.uint64) + np.uint64(parts << 32)) * _STEP)
        worth = np.diff(edges).astype(np.uint64) << np.uint64(40) | own >> np.uint64(24)
        out.append(own[np.argpartition(worth, spare)[spare:]])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def band_tops(size: int, percent: int) -> list[int]:
    """The largest sizes of the bands that hold ``size`` and its larger partners.

    The lower the threshold, the more parts there are and the fewer shingles in each.  Bands are
    narrow then, so that a part is not emptier than it needs to be.
    """
    tops, top = [], 16
    while True:
        if top >= size:
            tops.append(top)
            if top >= size * 100 // percent:
                return tops
        top = max(top + 1, int(top * (1.4 if percent >= 90 else 1.12)))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n, node)``: the size of a document's set and a digest that equal sets share."""
    out = T.StructType(
        [docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("node", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_runs(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, width)
                nodes = np.array([_node(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(nodes)), pa.array(np.diff(bounds)), _signed(nodes)],
                    out.names,
                )

    return docs.select("doc_id", "text").mapInArrow(run, out)


def _node(hashes: np.ndarray) -> np.uint64:
    """A digest of a sorted set that does not rest on the sums used for its parts."""
    import xxhash

    return np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes(), len(hashes)))


def _same_part(signatures: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first row of each signature's smallest node, a, b)``: a star of edges per signature."""
    order = np.lexsort((nodes, signatures))
    signatures, nodes = signatures[order], nodes[order]
    first = np.ones(len(order), bool)
    first[1:] = signatures[1:] != signatures[:-1]
    center = nodes[first][np.cumsum(first) - 1]
    apart = center != nodes
    edges = np.unique(np.stack([center[apart], nodes[apart]], 1), axis=0)
    return order[first], edges[:, 0], edges[:, 1]


def shared_parts(docs: DataFrame, shingles: int, width: int, percent: int) -> DataFrame:
    """``(a, b)`` edges that connect all nodes with an equal part.

    Every task connects its own nodes first and passes on one node for each signature.
    ``shingles`` is the size of all sets together.
    """
    buckets = max(1, 2 * shingles * (100 - percent) // 100 // BUCKET_SIGNATURES)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed(rows: list[tuple[np.uint64, np.ndarray]]) -> pa.RecordBatch:
            signatures = np.concatenate([p for _, p in rows])
            nodes = np.repeat(np.array([n for n, _ in rows]).view(np.int64), [len(p) for _, p in rows])
            kept, a, b = _same_part(signatures, nodes)
            bucket = (signatures[kept] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            pairs = np.empty(len(kept), _ENTRY)
            pairs["signature"], pairs["node"] = signatures[kept][order] >> np.uint64(32), nodes[kept][order]
            own, starts = np.unique(bucket[order], return_index=True)
            packed = [p.tobytes() for p in np.split(pairs, starts[1:])] if len(own) else []
            # Edges found here travel in a bucket of their own, below 0.
            packed.append(np.stack([a, b], 1).tobytes())
            edges = -1 - int(signatures[0] >> np.uint64(2))
            return pa.RecordBatch.from_arrays(
                [pa.array([*own.tolist(), edges], pa.int64()), pa.array(packed, pa.binary())], ["bucket", "pairs"]
            )

        rows: list[tuple[np.uint64, np.ndarray]] = []
        size = 0
        for batch in batches:
            for _, data, offsets in row_runs(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, width)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    parts = part_signatures(hashes[a:b], percent)
                    if len(parts):
                        rows.append((_node(hashes[a:b]), parts))
                        size += len(parts)
                if size >= COMBINED_SIGNATURES:
                    yield passed(rows)
                    rows, size = [], 0
        if rows:
            yield passed(rows)

    def connect(table: pa.Table) -> pa.Table:
        packed = b"".join(table.column("pairs").to_pylist())
        if table.column("bucket")[0].as_py() >= 0:
            pairs = np.frombuffer(packed, _ENTRY)
            _, a, b = _same_part(pairs["signature"], pairs["node"])
        else:
            a, b = np.frombuffer(packed, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    combined = docs.select("text").mapInArrow(combine, "bucket long, pairs binary")
    return combined.groupBy("bucket").applyInArrow(connect, "a long, b long").distinct()


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 64-bit words for each set: shingles hashed to single bits."""
    maps = np.empty((len(sets), bits // 64), np.uint64)
    for own, values in zip(maps, sets, strict=True):
        flags = np.zeros(bits, bool)
        flags[values & np.uint64(bits - 1)] = True
        own[:] = np.packbits(flags).view(np.uint64)
    return maps


def links_in_tile(
    sets: list[np.ndarray], group: np.ndarray, probes: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect the tile's members as all its links would.

    ``sets`` come in the order of their size, and ``group`` holds what is known to be connected:
    members with equal numbers.  Only pairs with at least one member in ``probes`` are compared.
    The smaller set of a pair decides its size band, and every band has bitmaps of a fitting width.
    """
    sizes = np.array([len(s) for s in sets])
    groups = np.unique(group, return_inverse=True)[1].astype(np.int64)
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    found, start = [], 0
    while start < len(sets):
        stop = int(np.searchsorted(sizes, 3 * sizes[start] // 2, side="right"))
        last = int(ends[stop - 1])
        if last - start > 1 and probes[start:last].any() and (groups[start:last] != groups[start]).any():
            maps = _bitmaps(sets[start:last], 1 << max(6, int(2 * sizes[last - 1]).bit_length()))
            held = np.bitwise_count(maps).sum(1, dtype=np.int64)
            for i in range(start, stop):
                fits = groups[i + 1 : ends[i]] != groups[i]
                if not probes[i]:
                    fits &= probes[i + 1 : ends[i]]
                near = np.flatnonzero(fits) + i + 1
                if not len(near):
                    continue
                # A bit that only one of two sets has stands for a shingle that only this set has.
                both = np.bitwise_count(maps[near - start] & maps[i - start]).sum(1, dtype=np.int64)
                most = both + np.minimum(sizes[i] - held[i - start], sizes[near] - held[near - start])
                for j in near[100 * most >= percent * (sizes[i] + sizes[near] - most)]:
                    if groups[i] == groups[j]:
                        continue
                    at = np.minimum(np.searchsorted(sets[j], sets[i]), sizes[j] - 1)
                    common = int((sets[j][at] == sets[i]).sum())
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        found.append((i, int(j)))
                        groups[groups == groups[j]] = groups[i]
        start = stop
    return found


def _tile_links(members: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` links within each ``tile`` of ``members(tile, node, known, probe, shingles)``."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        order = np.lexsort((nodes, [len(s) for s in sets]))
        found = links_in_tile(
            [sets[i] for i in order],
            table.column("known").to_numpy()[order],
            table.column("probe").to_numpy(zero_copy_only=False)[order].astype(bool),
            percent,
        )
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[order][ends[:, 0]], "b": nodes[order][ends[:, 1]]})

    return members.groupBy("tile").applyInArrow(run, "a long, b long")


def _tile(*parts) -> F.Column:
    return F.concat_ws(":", *parts).alias("tile")


def find_links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """``(a, b)``: links between nodes that connect what all links together connect."""
    shingles = sets.agg(F.sum("n")).first()[0] or 0
    edges = cut_lineage(shared_parts(docs, shingles, width, percent))
    ends = edges.select(F.col("a").alias("id")).unionByName(edges.select(F.col("b").alias("id"))).distinct()
    clusters = connected_components(ends, edges)
    copies = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    wanted = cut_lineage(
        clusters.select(F.col("id").alias("node"), F.col("component").alias("cluster")).join(copies, "node")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in row_runs(batch.column("text")):
                hashes, bounds = shingle_sets(data, offsets, width)
                part = batch.slice(first, len(bounds) - 1)
                own = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("cluster"), part.column("blocks"), part.column("node"), _signed(np.array([_node(s) for s in own])),
                        pa.array([s.tobytes() for s in own], pa.binary()),
                    ],
                    ["cluster", "blocks", "node", "digest", "shingles"],
                )

    blocks = wanted.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    wanted = cut_lineage(wanted.join(blocks, "cluster").select("doc_id", "node", "cluster", "blocks"))

    def members(chosen: DataFrame) -> DataFrame:
        placed = join_found(docs.select("doc_id", "text"), chosen, "doc_id")
        return (
            placed.select("cluster", "blocks", "node", "text")
            .mapInArrow(run, "cluster long, blocks long, node long, digest long, shingles binary")
            .where("node = digest")  # a repeated id can carry other texts
            .drop("digest")
        )

    one = members(wanted.where("blocks = 1")).select(
        _tile("cluster"), "node", F.col("node").alias("known"), F.lit(True).alias("probe"), "shingles"
    )
    links, large = _tile_links(one, percent), wanted.where("blocks > 1")
    if large.isEmpty():
        return links
    again = cut_lineage(_by_rare_shingles(cut_lineage(members(large).select("node", "shingles")), percent))
    links = links.unionByName(_tile_links(
        again.where("blocks = 1").select(
            _tile("cluster"), "node", F.col("node").alias("known"), F.lit(True).alias("probe"), "shingles"
        ),
        percent,
    ))
    large = again.where("blocks > 1")
    if large.isEmpty():
        return links
    split = large.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return links.unionByName(_links_across_blocks(cut_lineage(split), percent))


def _by_rare_shingles(members: DataFrame, percent: int) -> DataFrame:
    """``(cluster, blocks, node, shingles)`` of the ``members(node, shingles)`` that may link with another.

    Linked sets share at least ``percent`` of the shingles of either.  In any order of all shingles,
    the first ``100 - percent`` of a hundred and one more then hold a common one.  With the rarest
    first, a passage that many texts quote comes last and does not bring these together.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("shingles").to_pylist()
            own, counts = np.frombuffer(b"".join(packed), np.int64), [len(p) // 8 for p in packed]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (own, np.repeat(batch.column("node").to_numpy(), counts), np.repeat(counts, counts))],
                ["shingle", "node", "n"],
            )

    rows = members.mapInArrow(single, "shingle long, node long, n long")
    common = cut_lineage(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1"))
    # A shingle that only one set holds comes first and connects nothing.
    others = F.col("n") - F.size("common")
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - others
    first = (
        rows.join(common, "shingle").groupBy("node")
        .agg(F.first("n").alias("n"), F.array_sort(F.collect_set(F.struct("held", "shingle"))).alias("common"))
        .where(needed > 0)
        .select("node", F.explode(F.slice("common", 1, needed.cast("int"))["shingle"]).alias("shingle"))
    )
    first = cut_lineage(first)
    centers = first.groupBy("shingle").agg(F.min("node").alias("a"))
    edges = cut_lineage(first.join(centers, "shingle").where("a != node").select("a", F.col("node").alias("b")).distinct())
    ends = edges.select(F.col("a").alias("id")).unionByName(edges.select(F.col("b").alias("id"))).distinct()
    clusters = connected_components(ends, edges).select(F.col("id").alias("node"), F.col("component").alias("cluster"))
    sizes = members.select("node", (F.octet_length("shingles") / 8).alias("n")).join(clusters, "node")
    blocks = sizes.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = cut_lineage(clusters.join(blocks, "cluster"))
    return members.join(placed, "node").select("cluster", "blocks", "node", "shingles")


def _links_across_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links in clusters of several blocks.

    First every block is compared within itself and with a few members that all blocks share.
    What is not connected to its cluster's largest group by then is compared with every block.
    """
    lead = F.pmod(F.xxhash64("node", F.lit(1)), F.greatest(F.lit(1), F.col("size") / SHARED_MEMBERS).cast("long")) == 0
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    shared = members.join(sizes, "cluster").where(lead)
    blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    everywhere = shared.withColumn("at", F.explode(blocks)).where("at != block").drop("size")
    first = members.withColumn("at", F.col("block")).unionByName(everywhere)
    near = cut_lineage(_tile_links(
        first.select(_tile("cluster", "at"), "node", F.col("node").alias("known"), F.lit(True).alias("probe"), "shingles"),
        percent,
    ))
    known = connected_components(members.select(F.col("node").alias("id")), near).select(
        F.col("id").alias("node"), F.col("component").alias("known")
    )
    grouped = members.select("cluster", "node").join(known, "node").groupBy("cluster", "known").count()
    largest = grouped.groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    placed = cut_lineage(members.join(known, "node").join(largest, "cluster"))
    rest = placed.where("known != largest")
    if rest.isEmpty():
        return near
    rests = rest.groupBy("cluster").agg(F.max("block").alias("last"))
    lefts = placed.join(rests, "cluster").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    rights = rest.withColumn("at", F.explode(blocks))
    across = lefts.select(
        _tile("cluster", "block", "other"), "node", "known", F.lit(False).alias("probe"), "shingles"
    ).unionByName(rights.select(_tile("cluster", "at", "block"), "node", "known", F.lit(True).alias("probe"), "shingles"))
    return near.unionByName(_tile_links(across, percent))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Words are runs of bytes other than ASCII white space, with A to Z in lower case.  Two
    documents link when 100 x intersection >= ``percent`` x union of their distinct shingles of
    ``width`` words; ``component_id`` is the smallest id reachable by links.  A document without
    words (null, empty or blank) has no shingles and links with nothing.  Repeated ids are one
    document with several texts.  Other columns are not read.
    """
    sets = cut_lineage(describe_sets(docs, width))
    some = sets.where("n > 0")
    links = cut_lineage(find_links(docs, some, width, percent))
    ends = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct()
    joined = connected_components(ends, links).select(F.col("id").alias("node"), F.col("component").alias("root"))
    rooted = sets.select("doc_id", "n", "node").join(joined, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    smallest = rooted.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
