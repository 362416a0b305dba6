"""Page extraction, neighbour search and the pipeline on small rows made for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tablescope.llm import graph_search, pages


def test_main_text_of_odd_pages():
    article = "<h1>Title &amp; more</h1><p>one\n  two<br>three<p><b>four"
    around = "<nav>menu</nav><div class='ad-box'>buy</div>{}<div id=comments>first!</div><footer>f</footer>"
    page = "<html><head><title>t</title></head><body>" + around.format(f"<article>{article}</article>")
    wanted = "Title & more\n\none two three\n\nfour"
    assert pages.main_text(page) == wanted
    assert pages.main_text("<body>" + around.format(f"<div>{article}</div>")) == wanted
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<script>x<") == ""
    assert pages.main_text("plain") == "plain"


def test_names_do_not_remove_the_article():
    story, menu = "<h1>Title</h1><p>A story of some words</p>", "<div class=sidebar>See also</div>"
    for page in (
        f"<div class='layout with-sidebar'><article>{story}</article>{menu}</div>",
        f"<div class='layout with-sidebar'><div>{story}</div>{menu}</div>",
        f"<main class='content has-sidebar'>{story}{menu}</main>",
        f"<article class='post comment-open'>{story}</article>{menu}",
        f"<main><div class=with-sidebar><article>{story}</article></div><div id=comments>{'long talk ' * 99}</div></main>",
        f"<div>{story}</div><article class=related>Another one</article>",
    ):
        assert pages.main_text(f"<body>{page}") == "Title\n\nA story of some words", page


def test_what_a_site_repeats_goes(spark):
    body = "<body><div class=intro><p>Our site since 1999</p></div><div class=story><p>Story {0}</p><p>about {0}</p></div>"
    rows = [(i, f"http://a.example/{i}", body.format(i), "x") for i in range(30)]
    rows += [(30, None, "<p>alone</p>", "x"), (31, "http://a.example/x", None, "x"), (0, *rows[0][1:])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r["page_id"], r["text"]) for r in pages.extract_text(table).collect()]
    wanted = [(i, f"Story {i}\n\nabout {i}") for i in [*range(30), 0]] + [(30, "alone"), (31, "")]
    assert sorted(got) == sorted(wanted)
    assert pages.extract_text(table.where("false")).count() == 0


def test_what_a_site_repeats_inside_articles_goes(spark):
    body = "<body><article><h1>Story {0}</h1><p>all that is new about {0}</p><div class=box>Read us daily</div></article>"
    table = spark.createDataFrame([(i, "http://a.example/", body.format(i)) for i in range(30)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_text(table).collect()}
    assert got == {i: f"Story {i}\n\nall that is new about {i}" for i in range(30)}


def test_copies_of_one_article_are_no_boilerplate(spark):
    body = (
        "<body><div class=top>Our site</div><div class=date>Day {0}</div>"
        "<div class=lead>Lead of story {1}</div><div class=story>Text of story {1}</div>"
    )
    rows = [(i, "http://a.example/", body.format(i, max(i, 40))) for i in range(50)]  # 41 of 50 are copies
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_text(table).collect()}
    assert got == {i: f"Day {i}\n\nLead of story {max(i, 40)}\n\nText of story {max(i, 40)}" for i in range(50)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:700] = vectors[200]  # one vector with a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    usable = graph_search.usable_vectors(table, "vec_id", "embedding").cache()
    found = graph_search.search_index(graph_search.build_index(usable), usable.where("id % 50 = 0 or id = 9005"), 10)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert 9005 not in got and len(got) == 30
    hits = 0
    for query, near in got.items():
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        hits += len({i for i, _ in near} & set(best.tolist()))
        assert len(near) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in near)
    assert hits >= 0.95 * 300
    assert graph_search.search_index(graph_search.build_index(usable.where("false")), usable, 3).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf0001)
    assert 0.8 * docs.count() <= kept.count() < docs.count()
    assert kept.select("doc_id").distinct().count() == kept.count()
    assert kept.where("n_tokens = 0").count() == 0


def test_unlabelled_documents_are_kept(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 + 3", None), (4, "Wörter", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_texts_that_share_an_id_or_have_none(spark, sf0001):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("sea", "tree", "stone"))
    rows = [(1, one), (5, one), (5, two), (5, three), (5, three), (None, two), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (5, two), (5, three), (None, "alone here")], key=str)
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first()["text"]
    docs = spark.createDataFrame([(None, item), (None, one), (5, item), (5, two)], "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.without_benchmark(spark, docs, sf0001).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (5, two)], key=str)


def test_stages_take_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns, name
        assert after.count() <= docs.count()
        assert stage(spark, docs.where("false"), odd).count() == 0


def test_vectors_that_differ_in_the_sign_of_a_zero_are_found(spark):
    rows = [(i, [0.0 if i % 2 else -0.0, float(1 + i // 4)], "x") for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    usable = graph_search.usable_vectors(table, "vec_id", "embedding")
    near = graph_search.search_index(graph_search.build_index(usable), usable.where("id = 0"), 50)
    assert sorted(r["vec_id"] for r in near.collect()) == list(range(1, 40))


def test_a_column_named_digest_survives(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("Digest", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        assert after.where("Digest = 'own'").count() == after.count() > 0, name


def test_a_notice_with_a_few_variants_goes(spark):
    body = "<body><div class=box>Read us daily{1}</div><div class=story><p>Story {0} is long</p><p>and all about {0}</p></div>"
    rows = [(i, "http://a.example/", body.format(i, f", edition {i}" if i % 20 == 0 else "")) for i in range(1000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_text(table).collect()}
    assert got == {i: f"Story {i} is long\n\nand all about {i}" for i in range(1000)}


def test_a_very_long_page_is_kept_whole():
    story = [f"Paragraph {i} of a page made up for the test" for i in range(60_000)]
    page = "<body><nav>Menu</nav><article>" + "".join(f"<p>{p}</p>" for p in story) + "</article>"
    assert pages.main_text(page) == "\n\n".join(story)
