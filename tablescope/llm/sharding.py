"""Weighted rendezvous hashing of records onto shards.

Every (record key, shard) pair gets a pseudo-random score that depends on nothing else; a
record lives on the shard that scores highest.  Adding a shard therefore moves only the
records on which the new shard wins, and removing one moves only its own records.  All of it
is column expressions: no key is special, equal texts under different keys spread out, and
nothing is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together within a shard; see :func:`number_slots`.
SLOT_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; shares are in proportion to ``weights``.

    A shard of weight w scores ``-w / ln(u)`` for a uniform u in (0, 1) drawn from the hash of
    the key and the shard's number.  A null key is a key like any other.  Ties, which need
    equal 53-bit hashes, go to the larger shard number.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        scores.append(
            F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("s"), F.lit(shard).alias("n"))
        )
    best = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return best["n"]


def number_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of every shard 0, 1, 2 ... without gaps.

    A shard is dealt by a hash of ``order`` into bins of about ``SLOT_ROWS`` rows; rows are
    numbered inside their bin and shifted by the sizes of the bins before it, so a shard of any
    size never meets in one task.  Rows equal in ``order`` get neighbouring numbers.
    """
    rows = df.count()
    bins = max(1, -(-rows // SLOT_ROWS))
    dealt = df.withColumn("_bin", F.pmod(F.xxhash64(*order, F.lit("slot")), F.lit(bins)))
    before = Window.partitionBy(shard).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard, "_bin")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(shard, "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(shard, "_bin").orderBy(*order)
    return (
        dealt.withColumn("_at", F.row_number().over(inside) - 1)
        .join(starts, [shard, "_bin"])
        .withColumn(slot, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_bin", "_at", "_start")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Where every row of ``docs(doc_id, text)`` lives now and with one more shard.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8 for the id, ``text_crc32`` the
    text's checksum (null: that of an empty text).  Repeated ids share a shard.  Other columns
    are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, weights[-1]]).alias("grown_shard"),
    )
    numbered = number_slots(placed, "shard", ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
