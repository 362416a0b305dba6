"""Preparing a corpus for training: language, near duplicates, benchmark leaks, privacy, pieces.

``STAGES`` lists the steps.  Each takes the documents that the step before has kept and returns
those to keep, with the same columns; the last one returns their piece ids.

Id and text together name a document: different texts that share an id, or have none, are
judged each on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import decontamination, jaccard, language, pieces, private_data
from tablescope.llm.joins import join_found
from tablescope.llm.queries import piece_model
from tablescope.plans.tables import load
from tablescope.session import cut_lineage


def by_digest(docs: DataFrame) -> DataFrame:
    """The documents with a digest of id and text, never null, in place of their id."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def unused_name(docs: DataFrame) -> str:
    """A column name that the documents do not have, for their digests."""
    name = "digest"
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose digest is no ``doc_id`` of ``rejected``."""
    name = unused_name(docs)
    digests = cut_lineage(rejected.select(F.col("doc_id").alias(name)).distinct())
    named = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    return join_found(named, digests, name, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is a toss-up.

    If no document names its language, none can be told apart and only those without letters go.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(by_digest(docs), model)
    return without(docs, found.where((F.col("lang_pred") == language.UNDETERMINED) | F.col("ambiguous")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, once."""
    groups = cut_lineage(jaccard.similar_groups(by_digest(docs)))
    shared = groups.where("doc_id != component_id").select("component_id").distinct()
    members = cut_lineage(
        join_found(groups, cut_lineage(shared), "component_id", "left_semi")
        .select(F.col("doc_id").alias("digest"), "component_id").distinct()
    )
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))
    firsts = join_found(ids, members, "digest").groupBy("component_id").agg(first.alias("first")).select("first.digest")
    copies = join_found(members, cut_lineage(firsts), "digest", "left_anti")
    kept = without(docs, copies.select(F.col("digest").alias("doc_id")))
    name = unused_name(docs)
    repeated = cut_lineage(groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(name)))
    if repeated.isEmpty():
        return kept
    named = kept.withColumn(name, F.xxhash64("doc_id", "text"))
    again = join_found(named, repeated, name, "left_semi").dropDuplicates([name])
    return join_found(named, repeated, name, "left_anti").unionByName(again).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without(docs, decontamination.leaked_documents(by_digest(docs), load(spark, folder, "benchmark")))


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the text."""
    redacted = private_data.redact_documents(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts as piece ids, with what the ids decode to.

    The ids are written before they are decoded, so that a task never needs two Python workers,
    each with the vocabulary, at a time.
    """
    model = piece_model()
    decoded = pieces.decode_documents(cut_lineage(pieces.encode_documents(docs, model)), model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("private_data", without_private_data),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written and read again."""
    docs = load(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
