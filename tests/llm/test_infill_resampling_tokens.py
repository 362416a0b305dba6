"""Rearranged texts, target resampling and token counts against plain re-statements, on small odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

from tablescope.llm import infill, queries, resampling, token_counts
from tablescope.llm.text import row_runs

SCHEMA = "doc_id long, text string, form string, output string, n long, score string, bucket string"


@pytest.fixture(scope="module")
def odd_rows():
    """Texts made up for the tests, with columns that clash with those of the results."""
    random.seed(11)
    words = ["the", "of", "SEA", "stone's", "Über", "naïve", "1234", "漢字", "😀", "é", "\t", "\n\n", "  ", "--"]
    texts = [
        None, "", " ", "a", "漢", "😀", "<P>", "a <M> b", "<S", "P>", "<|endoftext|>", "x<|endoftext|> y<|endoftext|>",
        "It's we'll\r\n\r\n  x  ", "\x1c\x85 a\xa0b", "՘\U000323b0 young letters", "a" * 5000, "ab " * 9000,
        " ".join(random.choices(words, k=30_000)),
    ]
    texts += [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(120)]
    texts += ["".join(chr(random.choice([random.randrange(32, 127), random.randrange(160, 0xD800)])) for _ in range(40)) for _ in range(40)]
    rows = [(i, t, "x", "x", 1, "x", "x") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], rows[-1], (None, "no id " * 30, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


def draws(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def plain_infill(doc_id, text):
    text = text or ""
    h1, h2, h3, h4 = draws(1, doc_id)
    first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return (doc_id, len(text), "plain", None, None, text, text)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h4 % 100 < 20:
        return (doc_id, len(text), "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}", text)
    return (doc_id, len(text), "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}", text)


def test_rearranged_texts_follow_the_draws_and_go_back(docs, odd_rows):
    got = infill.rearrange(docs).withColumn("restored", infill.restored()).collect()
    want = [plain_infill(row[0], row[1]) for row in odd_rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}


def test_shares_of_forms_follow_the_settings(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    counts = dict(infill.rearrange(docs, 7, plain_percent=30, suffix_first_percent=50).groupBy("form").count().collect())
    assert abs(counts["plain"] / 4000 - 0.3) < 0.03
    assert abs(counts["spm"] / 4000 - 0.35) < 0.03


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def grams_of(text, width):
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]


def plain_resample(rows, target, width, buckets, percent, least):
    def counts(texts):
        out = [0] * buckets
        for text in texts:
            for gram in grams_of(text, width):
                out[zlib.crc32(gram.encode()) % buckets] += 1
        return out

    s, t = counts(r[1] for r in rows), counts(target)
    gains = [
        math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets))))
        for a, b in zip(s, t, strict=True)
    ]
    out = []
    for doc_id, text, *_ in rows:
        own = [gains[zlib.crc32(g.encode()) % buckets] for g in grams_of(text, width)]
        weight = sum(own) // len(own) if own else 0
        noise = math.floor(-1000 * math.log(-math.log((draws(2024, doc_id)[0] + 0.5) / 4294967296)))
        out.append([doc_id, len(words_of(text)), len(own), weight, weight + noise, None])
    long_enough = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize(("width", "buckets", "percent"), [(1, 10_000, 10), (3, 7, 60), (2, 500, 100)])
def test_resampling_equals_its_formula(spark, docs, odd_rows, width, buckets, percent):
    target = ["the SEA of stone", None, "", "naïve 漢字 1234 naïve"]
    given = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id long")
    got = resampling.resample(docs, given, width, buckets, percent)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_resample(odd_rows, target, width, buckets, percent, 20)


def test_equal_scores_take_ranks_by_id(spark):
    """One key for all: without ids every document has the same noise, and equal texts the same weight."""
    same = spark.range(50).select(F.lit(None).cast("long").alias("doc_id"), F.lit("word " * 20).alias("text"))
    ranks = [r["rank"] for r in resampling.resample(same, same, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 26))


def test_interned_grams_are_told_apart_by_their_bytes(odd_rows, monkeypatch):
    import pyarrow as pa

    _, data, offsets = next(row_runs(pa.array([r[1] for r in odd_rows]), limit=1 << 30))
    grams = resampling.Grams(data, offsets, 3)
    names = [grams.one(i) for i in range(len(grams.start))]
    assert grams.hashes().tolist() == [xxhash.xxh64_intdigest(name) for name in names]
    few = grams.hashes() % 5  # nearly every key collides
    monkeypatch.setattr(grams, "hashes", lambda: few)
    small = 3000
    for name in ("start", "length", "row"):
        setattr(grams, name, getattr(grams, name)[:small])
    few = few[:small]
    slots, owners = resampling.intern(grams)
    assert len(owners) == len(set(names[:small]))
    assert all(names[owners[s]] == name for s, name in zip(slots, names, strict=False))


def test_token_counts_equal_the_library(docs, odd_rows, monkeypatch):
    from tokenizers import Tokenizer

    vocabulary = queries.vocabulary(queries.MERGE_VOCABULARY)
    library = Tokenizer.from_str(vocabulary.decode())
    want = [
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in odd_rows
    ]
    got = token_counts.count_tokens(docs, vocabulary).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)  # forgetting changes nothing
    counter = token_counts.TokenCounter(vocabulary)
    assert [counter.count(t) for _, t, *_ in odd_rows] == [n for _, _, n in want]


def test_other_vocabularies_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        other = file.read()
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(other)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert infill.rearrange(nothing).count() == 0
    assert resampling.resample(nothing, nothing).count() == 0
    assert token_counts.count_tokens(nothing, queries.vocabulary(queries.MERGE_VOCABULARY)).count() == 0


def test_jobs_over_whole_tables(spark, sf0001):
    documents = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in queries.infill_documents(spark, sf0001).collect():
        output, text = plain_infill(row["doc_id"], documents[row["doc_id"]])[-2:]
        assert row["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    target = [r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    want = plain_resample(list(documents.items()), target, 1, 10_000, 10, 20)
    got = queries.benchmark_like_documents(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((r[0], *r[2:]) for r in want), key=repr)
    counted = queries.document_tokens(spark, sf0001).collect()
    assert len(counted) == len(documents)
    assert all(r["over_limit"] == (r["n_tokens"] > 512) and r["n_tokens"] <= r["n_bytes"] for r in counted)
