"""Quality, language, licences, web pages and the pipeline."""

import time

import pytest
from pyspark.sql import functions as F

from pitwall.llm import language, licenses, main_text, quality


def test_held_out_quality(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = quality.documents_quality(spark, medium).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.93 * len(rows) > 0


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x" * 200_000, "c")], "doc_id long, text string, score string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in quality.score_quality(docs, model).collect()] == [0.5] * 3


def test_held_out_language(spark, medium):
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = language.documents_language(spark, medium).join(truth, "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, small):
    known = spark.read.parquet(f"{small}/documents.parquet")
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 + 3\u00bd = 15\u00b2", 0), (4, "the and of that with this", 0)],
                                "doc_id long, text string, _found int")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd, language.fit_language(known)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en"}
    unlearnt = language.identify_language(odd, language.fit_language(known.limit(0)))
    assert {r["lang_pred"] for r in unlearnt.collect()} == {"und"}


def test_models_learn_from_all_of_a_text(spark):
    start, words = "0 " * 15_000, {"it": "della citta sono anche", "fi": "kaupungin ovat myos hyvin"}
    docs = spark.createDataFrame([(i, start + " ".join([words["fi" if i % 2 else "it"]] * (5 + i % 7)), "fi" if i % 2 else "it")
                                  for i in range(80)], "doc_id long, text string, lang string")
    model = language.fit_language(docs)
    assert all(r["lang_pred"] == r["lang"] for r in language.identify_language(docs, model).collect())
    judge = quality.fit_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, judge).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > max(scores[i] for i in range(0, 80, 2))


def test_licence_notices_are_found_where_they_stand(spark):
    filler = "some words that say nothing at all about it "
    notice = "licensed under the APACHE license, version 2.0"
    docs = spark.createDataFrame(
        [(1, filler * 40 + notice + ". " + filler), (2, "Released under the MIT License."), (3, filler), (4, None), (5, ""),
         (6, "Released under the old bridge."), (None, notice)], "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = licenses.find_licenses(docs).collect()
    assert sorted((str(r["doc_id"]), r["license"]) for r in found) == [("1", "Apache-2.0"), ("2", "MIT"), ("None", "Apache-2.0")]
    assert all(texts[r["doc_id"]][r["start"]:r["end"]].lower() in (notice.lower(), "released under the mit license") for r in found)


def test_licence_notices_against_a_search_for_their_words(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    words = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(F.lower("text"), F.lit(r"(\w+)")), " "), F.lit(" "))
    texts = [t for notices in licenses.NOTICES.values() for t in notices]
    plain = {(r["doc_id"], t) for t in texts for r in docs.where(
        F.contains(words, F.lit(" " + " ".join(licenses._WORD.findall(t.lower())) + " "))).collect()}
    found = {(r["doc_id"], r["notice"]) for r in licenses.find_licenses(docs).where("containment = 1").collect()}
    assert found == plain and plain


def test_the_gnu_licences_are_told_apart(spark):
    names = ["AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"]
    docs = spark.createDataFrame([(i, f"This is free software: {licenses.NOTICES[n][0]}. (c) A. All rights reserved")
                                  for i, n in enumerate(names)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(docs).collect())
    assert found == sorted(pair for i, n in enumerate(names) for pair in ((i, n), (i, "LicenseRef-All-Rights-Reserved")))


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""),
    ("<article><h1>A &amp; B</h1><p>One<b>two</b>\n  three<br>four<!-- no --><script>p('</p>')</script></article>", "A & B Onetwo three four"),
    ("<body><div class='cookie-notice'>We use cookies on this site and so on, as all sites do.</div><main><p>Long enough text of "
     "an article, with a sentence.</p><aside>Read more</aside><p>End.</p><form>Name <input></form></main>"
     "<section id='comments'><article><p>First!</p></article></section><footer>(c)</footer>",
     "Long enough text of an article, with a sentence. End."),
    ("<div><div>" + "Plain pages hold their text in nameless boxes, and it is found by its length alone. " * 2 + "</div>"
     "<div><a href=a>One</a> <a href=b>Two</a></div></div>",
     " ".join(["Plain pages hold their text in nameless boxes, and it is found by its length alone."] * 2)),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


ARTICLE = "An article that is long enough to be told from menus, and whose formula <math>a + b</math> stays in it."


@pytest.mark.parametrize("name", ["overflow-hidden", "content has-sidebar", "post category-social", "article comments-open",
                                  "story share-enabled"])
@pytest.mark.parametrize("page", ["<div class='{}'><article><p>{}</p></article></div>", "<article class='{}'><p>{}</p></article>",
                                  "<form id=page><div class='{}'><main><p>{}</p></main></div></form>"])
def test_class_names_with_other_meanings_leave_the_article(name, page):
    rest = "<div class='comment-list'><article>" + "A reader has much to say about this. " * 9 + "</article></div><div class=site-footer>(c) A</div>"
    assert main_text.main_text(page.format(name, ARTICLE) + rest) == ARTICLE.replace("<math>", "").replace("</math>", "")


def test_time_for_long_and_broken_pages_is_in_proportion():
    blocks = "".join(f"<div><p>Paragraph {i} of a very long page, with a sentence in it.</p></div><ul><li><a href=x>{i}</a></ul>" for i in range(10_000))
    start = time.process_time()
    assert main_text.main_text(f"<article>{blocks}</article>").count("Paragraph") == 10_000
    main_text.main_text("<div>a " * 20_000)
    assert time.process_time() - start < 5


def test_pipeline_stages_pass_on_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns
    packed = corpus_pipeline.run(spark, small)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
