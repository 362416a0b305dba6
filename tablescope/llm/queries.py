"""The operators of this subpackage applied, with production settings, to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import (
    decontamination, graph_search, infill, jaccard, language, pages, pieces, private_data, quality, repeats, resampling,
    sharding, token_counts,
)
from tablescope.plans.tables import load
from tablescope.session import cut_lineage

SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
MERGE_VOCABULARY = "byte_bpe_50k.json"
#: Tokens that a training example holds at most.
TOKEN_LIMIT = 512


def held_out() -> Column:
    """Documents kept from all training: a third of them, by the checksum of the id's digits."""
    return F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def piece_model(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return vocabulary(PIECE_MODEL, folder)


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder is by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 24 equal shards, with their place if a 25th is added."""
    return sharding.shard_documents(load(spark, folder, "documents"), [1.0] * SHARDS)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = piece_model()
    encoded = pieces.encode_documents(load(spark, folder, "documents"), model)
    return pieces.decode_documents(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = private_data.find_in_documents(load(spark, folder, "documents"))
    base = private_data.KINDS[:4]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = load(spark, folder, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out()))
    return quality.score_documents(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(load(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of the benchmark, and which."""
    return decontamination.leaked_documents(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return jaccard.similar_groups(load(spark, folder, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses if all strings of 400 bytes that occur again are removed."""
    lengths = F.transform("spans", lambda s: s["end"] - s["start"])
    return repeats.remove_repeats(load(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id is divisible by 20."""
    vectors = cut_lineage(graph_search.usable_vectors(load(spark, folder, "embeddings"), "vec_id", "embedding"))
    index = cut_lineage(graph_search.build_index(vectors))
    return graph_search.search_index(index, vectors.where(F.col("id") % 20 == 0), k=20)


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of both texts."""
    rearranged = infill.rearrange(load(spark, folder, "documents"))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(infill.restored(), "UTF-8"), 256).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    drawn = resampling.resample(load(spark, folder, "documents"), load(spark, folder, "benchmark"), width=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in tokens, and whether it exceeds a training example."""
    counted = token_counts.count_tokens(load(spark, folder, "documents"), vocabulary(MERGE_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
