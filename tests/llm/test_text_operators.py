"""Operators on documents against plain re-statements of what they promise, on small odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import (
    decontamination, jaccard, language, pieces, private_data, quality, repeats, sharding, suffixes,
)
from tablescope.llm.queries import piece_model

SCHEMA = "doc_id long, text string, spans string, n string"


@pytest.fixture(scope="module")
def odd_rows():
    """Texts made up for the tests: null, empty, blank, long, repeated, with clashing columns."""
    random.seed(5)
    words = ["the", "of", "sea", "stone", "Über", "naïve", "tree", "42", "漢字", "x"]
    long_text = " ".join(random.choices(words, k=20_000))
    texts = [None, "", "  \n\t", "a", "a b", "A  B", long_text, long_text, long_text + " end", "word " * 3000]
    base = random.choices(words, k=300)
    for _ in range(30):
        copy = list(base)
        for _ in range(random.randint(0, 12)):
            copy[random.randrange(300)] = str(random.random())
        texts.append(" ".join(copy))
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[12], rows[0], (None, "a b", None, None)]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 60)])
@pytest.mark.parametrize("block", [jaccard.BLOCK_SHINGLES, 900])
def test_similar_groups_match_all_pairs(docs, odd_rows, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard, "SHARED_MEMBERS", 2)
    keyed = [(r[0], shingles(r[1], width)) for r in odd_rows if r[0] is not None]
    group = {i: i for i, _ in keyed}
    for i, a in keyed:
        for j, b in keyed:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = [tuple(r) for r in jaccard.similar_groups(docs.where("doc_id is not null"), width, percent).collect()]
    assert sorted(got) == sorted((i, len(s), group[i]) for i, s in keyed)


def test_texts_that_quote_one_passage_are_not_compared_in_blocks(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("different texts were compared block by block")

    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(jaccard, "_links_across_blocks", refuse)
    passage = " ".join(f"quoted{i}" for i in range(60))
    rows = [(i, " ".join(f"own{i}x{j}" for j in range(40)) + " " + passage) for i in range(30)]
    rows.append((99, rows[7][1] + " more"))
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(30)} | {99: 7}


def test_null_ids_keep_their_row(docs, odd_rows):
    assert jaccard.similar_groups(docs).count() == len(odd_rows)


@pytest.mark.parametrize("most", [repeats.MOST_SURROUNDINGS, 1])
def test_repeats_match_brute_force(docs, odd_rows, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", most)
    length, seen = 60, {}
    raws = [(r[0], (r[1] or "").encode()) for r in odd_rows]
    for _, raw in raws:
        for i in range(len(raw) - length + 1):
            seen[raw[i : i + length]] = seen.get(raw[i : i + length], 0) + 1
    wanted = []
    for key, raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        wanted.append((str(key), len(raw), int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    got = [
        (str(r["doc_id"]), r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), bytes(r["kept"]))
        for r in repeats.remove_repeats(docs, length).collect()
    ]
    assert sorted(got) == sorted(wanted)


def test_deep_shallow_sort_orders_and_measures():
    rng = random.Random(2)
    base = bytes(rng.choices(b"ab", k=80))
    strings = [base[: rng.randint(0, 80)] + bytes(rng.choices(b"abc", k=rng.randint(0, 3))) for _ in range(400)]
    order, shared = suffixes.deep_shallow_sort(strings)
    assert [strings[i] for i in order] == sorted(strings)
    pairs = zip(order[:-1], order[1:], strict=True)
    assert shared[1:].tolist() == [len(os.path.commonprefix([strings[a], strings[b]])) for a, b in pairs]


def test_pieces_equal_the_library_and_decode(docs, odd_rows):
    import sentencepiece

    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = pieces.decode_documents(pieces.encode_documents(docs, model), model).collect()
    wanted = [(str(r[0]), ids := library.encode(r[1] or ""), library.decode(ids)) for r in odd_rows]
    assert sorted((str(r["doc_id"]), r["ids"], r["text"]) for r in got) == sorted(wanted)


@pytest.mark.parametrize("remembered", [3, pieces.REMEMBERED])
def test_pieces_of_random_characters(monkeypatch, remembered):
    monkeypatch.setattr(pieces, "REMEMBERED", remembered)  # forgetting changes nothing
    codec = pieces.PieceCodec(piece_model())
    rng = random.Random(1)
    parts = [*" ▁\n\t.aeß漢字😀\x00�", "the", "   ", "<s>", "<0x0A>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    ids = [np.frombuffer(packed, np.int32).tolist() for packed in codec.encode_batch(texts)]
    assert ids == codec.library.encode(texts)
    assert [codec.decode(np.array(i, np.int32)) for i in ids] == codec.library.decode(ids)


def test_private_data_equals_the_patterns():
    # Addresses and numbers made up for the test.
    rng = random.Random(4)
    parts = ["a.b@c.d", "@", ".", "x@y", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "-", " ", "7", "é", "+", "http://u:p@h.io"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        wanted = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if max(map(int, m[0].split("."))) <= 255:
                wanted.append(("ip", *m.span()))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and private_data.luhn(digits):
                wanted.append(("card", *m.span()))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                wanted.append(("phone", *m.span()))
        got = [s for s in private_data.find_spans(text) if s[0] in private_data.KINDS[:4]]
        assert sorted(got) == sorted(wanted), text


def test_redaction_keeps_the_rest(docs, odd_rows):
    # An account number and addresses made up for the test.
    assert private_data.redact("to me@x.org, IBAN: GB82 WEST 1234 5698 7654 32.") == "to [EMAIL], IBAN: [ACCOUNT]."
    redacted = private_data.redact_documents(docs)
    assert redacted.columns == docs.columns and redacted.count() == len(odd_rows)
    assert private_data.find_in_documents(docs).count() == len(odd_rows)


def test_shards_are_gapless_and_grow_by_moving_into_the_new_one(docs, odd_rows):
    rows = sharding.shard_documents(docs, [1.0, 2.0, 1.0]).collect()
    assert len(rows) == len(odd_rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    texts = {r[0]: (r[1] or "").encode() for r in odd_rows}
    assert all((r["size"], r["text_crc32"]) == (len(t := texts[r["doc_id"]]) + 8, zlib.crc32(t)) for r in rows)


def test_shares_follow_the_weights(spark):
    ids = spark.range(20_000).withColumn("shard", sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]))
    assert abs(ids.where("shard = 1").count() / 20_000 - 0.75) < 0.02


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(6)
    item = [f"w{i}" for i in range(40)]
    noisy = [w if i % 5 else f"other{i}" for i, w in enumerate(item)]
    filler = [str(rng.random()) for _ in range(200)]
    texts = {1: filler + item + filler, 2: filler + noisy, 3: filler, 4: filler + item[:5] + filler, 5: item[20:] + filler}
    rows = [(k, " ".join(v).upper()) for k, v in texts.items()] + [(6, None), (7, ""), (1, " ".join(texts[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    got = decontamination.leaked_documents(docs, tests).collect()
    assert {r["doc_id"]: r["item_ids"] for r in got} == {1: [9], 2: [9], 5: [9]}
    assert decontamination.leaked_documents(docs, tests.where("false")).count() == 0


def test_leaks_in_scripts_without_blanks(spark):
    # Questions and texts made up for the test.
    items = ["水在标准大气压下的沸点是多少度？", "ร้านกาแฟแห่งนี้เปิดกี่โมง", "コーヒーはどこで買えますか"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(i, f"昨天老师问我们{item}然后大家都笑了。") for i, item in enumerate(items)]
    rows.append((9, "昨天老师带我们去看海，然后大家都笑了。"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in decontamination.leaked_documents(docs, tests).collect()}
    assert got == {0: [0], 1: [1], 2: [2]}


def test_language_and_quality_on_held_out_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 2 = 1")
    assert found.where("lang_pred = lang").count() >= 0.95 * found.count()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    scores = quality.score_documents(docs, quality.fit(docs, labels.where("doc_id % 2 = 0")))
    held = scores.join(labels, "doc_id").where("doc_id % 2 = 1")
    assert held.where("(score >= 0.5) = (quality = 1)").count() >= 0.85 * held.count()


def test_classifiers_without_labels_or_letters(docs, odd_rows):
    unknown = language.identify(docs, language.fit(docs.selectExpr("doc_id", "text", "cast(null as string) lang")))
    assert {r["lang_pred"] for r in unknown.collect()} == {"und"}
    model = language.fit(docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'p', 'q') lang"))
    by_id = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert [by_id[i]["lang_pred"] for i in (0, 1, 2)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in by_id.values())
    flat = quality.score_documents(docs, quality.fit(docs, docs.selectExpr("doc_id", "cast(null as int) quality")))
    assert flat.count() == len(odd_rows) and flat.select("score").distinct().count() == 1


def test_empty_tables(nothing):
    model = piece_model()
    assert jaccard.similar_groups(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
    assert pieces.decode_documents(pieces.encode_documents(nothing, model), model).count() == 0
    assert private_data.find_in_documents(nothing).count() == 0
    assert sharding.shard_documents(nothing, [1.0]).count() == 0
    assert language.identify(nothing, language.fit(nothing.withColumn("lang", F.lit("x")))).count() == 0
    assert quality.score_documents(nothing, quality.fit(nothing, nothing.selectExpr("doc_id", "1 quality"))).count() == 0
    assert decontamination.leaked_documents(nothing, nothing.selectExpr("doc_id item_id", "text")).count() == 0


def test_links_in_a_tile_connect_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 2, 7, 40, 41, 300, 900):
        base = rng.integers(0, 1 << 63, size).astype(np.uint64)
        for changed in (0, 1, size // 12, size // 5, size // 3):
            other = base.copy()
            other[:changed] = rng.integers(0, 1 << 63, changed).astype(np.uint64)
            sets.append(np.unique(other))
    sets.sort(key=len)
    probes = rng.random(len(sets)) < 0.6

    def classes(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    for chosen in (np.ones(len(sets), bool), probes):
        wanted = [
            (i, j)
            for i in range(len(sets))
            for j in range(i)
            if (chosen[i] or chosen[j])
            and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
        ]
        found = jaccard.links_in_tile(sets, np.arange(len(sets)), chosen, 80)
        assert classes(found) == classes(wanted)


def plain_overlaps(text, item):
    """Every way to line up the two in which 11 of 13 words in a row agree and a seed hits."""
    cut = lambda t: re.findall(r"[a-z0-9]+", t.lower())
    words, item = cut(text), cut(item)
    found = set()
    for start in range(-len(item) + 1, len(words)):
        same = [0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(item)]
        length = min(13, len(item))
        close = any(10 * sum(same[i : i + length]) >= 8 * length for i in range(len(item) - length + 1))
        hit = any(
            all(same[i + j] for j, kept in enumerate(mask) if kept == "1")
            for mask in decontamination.MASKS for i in range(len(item) - len(mask) + 1)
        )
        if close and hit:
            found.add((start, sum(same)))
    return found


def test_overlaps_equal_every_way_to_line_up(spark):
    random.seed(3)
    item = [random.choice("abcdefghijk") for _ in range(40)]
    texts = [" ".join(random.choices("abc", k=80)) for _ in range(10)]  # made up to hit by chance
    for changes in range(12):
        copy = [random.choice("xyz") if random.random() < changes / 40 else w for w in item]
        texts.append(" ".join(["w"] * random.randint(0, 9) + copy[random.randint(0, 9) :] + copy[:20]))
    items = [" ".join(item), "a b c a b c a", "c c c c c c", " ".join(random.choices("abc", k=30))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, item string")
    got = {tuple(r) for r in decontamination.overlaps(docs, benchmark).collect()}
    want = {(i, j, *found) for i, t in enumerate(texts) for j, item in enumerate(items) for found in plain_overlaps(t, item)}
    assert got == want
    assert len(want) > 30


def test_one_repeated_word_lines_up_quickly(spark):
    docs = spark.createDataFrame([(1, "cell " * 20_000), (2, "other words " * 9)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "cell " * 200)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaked_documents(docs, benchmark).collect()] == [(1, 1, 200, [7])]


def test_quality_sees_two_features_that_decide_together():
    random.seed(1)
    x = np.array([[random.random() < 0.5, random.random() < 0.5, random.random()] for _ in range(2000)], float)
    y = (x[:, 0] != x[:, 1]).astype(int)
    model = quality.fit_tables(x, y)
    assert ((model.score(x) >= 0.5) == y).mean() > 0.95


def test_segments_behind_line_breaks_are_checked():
    codec = pieces.PieceCodec(piece_model())
    for part in ("word", "\n", "\u2581", "\u2581word", "\u2581\u2581"):
        codec.check([(part, codec.merge(part))])
        with pytest.raises(ValueError, match="library"):
            codec.check([(part, (5, 5))])
