"""Finding benchmark passages in training documents with spaced seeds.

A seed is the hash of a few words at fixed distances; the words between them are ignored, so a
passage with a word replaced here and there still shares seeds with the benchmark.  Every seed
of every document is looked up among the benchmark's seeds.  A hit fixes how the two texts line
up, and the passage counts as leaked if enough of the words around the hit agree.

Everything runs as column expressions in scans of the documents: their seeds are never
shuffled or stored, only the places where documents and items line up are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.llm.joins import BROADCAST_ROWS
from tablescope.session import cut_lineage

#: Compared (1) and ignored (0) word positions of a seed.
MASKS = ("11111", "110111", "1101011")
#: So many words around a hit are compared (all of a shorter item's), and this share must agree.
OVERLAP_WORDS, AGREEMENT = 13, 0.8
#: Letters of scripts that put no blanks between words; each counts as a word.  The range in front
#: settles most letters of other scripts with one comparison.
UNSPACED = (
    r"[\u0E00-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\u30FC\uFF70"
    r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
)
#: Benchmark words sent to all tasks at once; a larger benchmark is matched block by block.
BLOCK_WORDS = 500_000


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case; null has none.

    Scripts without blanks between words would make a whole clause one word, so their letters
    stand alone.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"({UNSPACED})", " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _seeds(found: Column, at: Column) -> Column:
    """The hash of each mask laid on the words from position ``at``; null where it sticks out."""
    hashes = []
    for number, mask in enumerate(MASKS):
        taken = [F.get(found, at + i) for i, kept in enumerate(mask) if kept == "1"]
        fits = F.size(found) >= at + len(mask)
        hashes.append(F.when(fits, F.xxhash64(F.lit(number), *taken)))
    return F.array(*hashes)


def _seed_rows(texts: DataFrame, key: str) -> DataFrame:
    """``(key, words, at, mask, seed)``: one row for every position and mask."""
    shortest = min(map(len, MASKS))
    return (
        texts.where(F.size("words") >= shortest)
        .select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - shortest)).alias("at"))
        .select(key, "words", "at", F.posexplode(_seeds(F.col("words"), F.col("at"))).alias("mask", "seed"))
        .where(F.col("seed").isNotNull())
    )


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, at, words)``: leaked passages of ``benchmark(item_id, text)`` in
    ``docs(doc_id, text)``.

    ``at`` is the document word on which the item's first word falls (negative if the document
    begins inside the item) and ``words`` how many of the item's words agree there.  Null and
    empty texts hold nothing; items of fewer than five words (letters, in scripts without blanks)
    are too short to tell a leak from chance and match nothing.  Repeated documents and items give
    each overlap once, and so do texts that repeat one word.  Other columns are not read.
    """
    items = cut_lineage(
        benchmark.select("item_id", words(F.col("text")).alias("item"))
        .where(F.size("item") > 0)
        .distinct()
        .withColumn("number", F.xxhash64("item_id", "item"))
    )
    total = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_WORDS))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), words(F.col("text")).alias("words"))
    hits = None
    for block in range(blocks):
        own = items.where(F.pmod("number", F.lit(blocks)) == block)
        seeds = _seed_rows(own.select("number", F.col("item").alias("words")), "number").select(
            "seed", "mask", "number", F.col("at").alias("item_at")
        )
        found = (
            _seed_rows(texts, "doc")
            .join(F.broadcast(seeds.distinct()), ["seed", "mask"])
            .join(F.broadcast(own), "number")
            .where(~_repeats_hit())
            .select("doc", "number", (F.col("at") - F.col("item_at")).alias("start"))
        )
        hits = found if hits is None else hits.unionByName(found)
    lined_up = cut_lineage(hits.groupBy("doc", "number").agg(F.collect_set("start").alias("starts")))
    size = lined_up.agg(F.sum(F.size("starts") + 1)).first()[0] or 0
    pairs = texts.join(F.broadcast(lined_up) if size <= BROADCAST_ROWS else lined_up, "doc")
    return _verified(pairs.join(F.broadcast(items) if blocks == 1 else items, "number")).distinct()


def _repeats_hit() -> Column:
    """Whether the same mask hits one word earlier too, with the texts lined up in the same way.

    Only the first of such hits is needed: it stands for the whole way the texts line up, however
    many words they repeat.
    """
    same = lambda i: F.get(F.col("words"), F.col("at") - 1 + i) == F.get(F.col("item"), F.col("item_at") - 1 + i)
    earlier = F.lit(False)
    for number, mask in enumerate(MASKS):
        agree = F.lit(True)
        for i, kept in enumerate(mask):
            if kept == "1":
                agree = agree & same(i)
        earlier = F.when(F.col("mask") == number, agree).otherwise(earlier)
    return F.coalesce(earlier, F.lit(False))


def _verified(pairs: DataFrame) -> DataFrame:
    """Keep the ``starts`` at which a stretch of the item's words agrees well enough with the document's."""
    zero = F.lit(0).cast("long")
    none = F.struct(zero.alias("bits"), F.lit(0).alias("most"), zero.alias("words"))

    def slide(seen: Column, agrees: Column) -> Column:
        # The last words' agreements are the bits of a number; the most that were ever set is kept.
        bits = (seen["bits"] * 2 + agrees).bitwiseAND(F.lit((1 << OVERLAP_WORDS) - 1))
        most = F.greatest(seen["most"], F.bit_count(bits))
        return F.struct(bits.alias("bits"), most.alias("most"), (seen["words"] + agrees).alias("words"))

    def compare(start: Column) -> Column:
        there = lambda i: F.get(F.col("words"), start + i)
        same = F.transform("item", lambda word, i: F.coalesce(there(i) == word, F.lit(False)).cast("long"))
        return F.aggregate(
            same, none, slide,
            lambda seen: F.struct(start.alias("at"), seen["most"].alias("most"), seen["words"].cast("int").alias("words")),
        )

    enough = F.ceil(F.least(F.lit(OVERLAP_WORDS), F.size("item")) * AGREEMENT)
    passages = F.filter(F.transform("starts", compare), lambda found: found["most"] >= enough)
    return pairs.select("doc_id", "item_id", F.explode(passages).alias("found")).select(
        "doc_id", "item_id", "found.at", "found.words"
    )


def leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_items, n_words, item_ids)`` of the documents that hold benchmark passages.

    ``n_words`` is the number of agreeing words of the longest overlap.
    """
    return (
        overlaps(docs, benchmark)
        .groupBy("doc_id", "item_id")
        .agg(F.max("words").alias("words"))
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.max("words").cast("long").alias("n_words"),
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        )
    )
