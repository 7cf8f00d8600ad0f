"""Languages, page templates, source budgets and the whole pipeline on made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from made_documents import documents
from paddock.llm import languages
from paddock.llm.languages import keep_known_languages, label_languages, learn_languages
from paddock.llm.mixing import mix_sources, repeat_by_epochs, share_budget
from paddock.llm.templates import extract_main_text
from pyspark.sql import functions as F

WORDS = {"en": "the and with that from this have which their would".split(),
         "de": "der und nicht eine werden auch nach über wurde durch".split(),
         "ru": "это как они было только после может через между".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(prose(rng, lang, 40), lang) for lang in WORDS for _ in range(30)]
    return learn_languages(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))


def test_mixed_text_is_labelled_in_spans(documents, model):
    rng = random.Random(2)
    text = f"{prose(rng, 'en', 30)} {prose(rng, 'de', 20)} {prose(rng, 'ru', 10)}"
    rows = [(1, text), (2, None), (3, "12 345 !?"), (4, prose(rng, "de", 3)), (5, "漢字")]
    found = {r.doc_id: r for r in label_languages(documents(rows), model).collect()}
    assert [(s.lang, s.words) for s in found[1].spans] == [("en", 30), ("de", 20), ("ru", 10)]
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "und", "und", "de"]
    assert found[5].lang_pred in WORDS and 0 <= found[5].score <= 1


def test_mixed_languages_are_kept(spark, documents, model):
    # Made-up mixtures: many English words that say little, fewer German ones that say much.
    rng = random.Random(3)
    uneven = " ".join(["the"] * 55 + ["nicht werden wurde"] * 15)
    docs = documents([(1, uneven), (2, " ".join(prose(rng, lang, 20) for lang in WORDS)), (3, None), (4, "1 2 3")])
    kept = keep_known_languages(docs, model)
    assert {r.doc_id for r in kept.collect()} == {1, 2}
    found = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert found[1].lang_pred == "en" and found[1].score == pytest.approx(0.55, abs=0.01)
    assert found[2].score == pytest.approx(1 / 3, abs=0.01)


def test_rare_languages_are_learned_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(languages, "TRAINING_DOCUMENTS", 20)
    rng = random.Random(4)
    rows = [(prose(rng, "en", 5), "en") for _ in range(4000)] + [(prose(rng, "ru", 5), "ru") for _ in range(3)]
    assert learn_languages(spark.createDataFrame(rows, "text string, lang string")).languages == ["en", "ru"]


def test_all_documents_are_kept_if_no_language_is_labelled(spark, documents):
    docs = documents([(1, "some words"), (2, "andere Worte")])
    unlabelled = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert keep_known_languages(docs, unlabelled).count() == 2


def page(body: str) -> str:
    return (f"<html><head><title>t</title></head><body><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>OK?</div>"
            f"{body}<form>Mail</form><div id=comments><p>First!</div><footer>&copy; Site</footer>")


def test_main_text_of_pages(spark):
    rows = [(i, "https://a.example/x", page(
        f"<article><h1>Title {i}</h1><p>One\n  &amp; <b>two</b> {i}<p>Last<script>x</p></script> {i}</p>"
        f"<p>Shared by all</p></article>")) for i in range(12)]
    rows += [(50, "https://b.example/1", page("<div class=story><p>Plain words</p></div>")),
             (51, None, None), (52, "no url", "loose text <p>and more"), (None, "https://a.example/y", "")]
    found = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert found[i].text == f"Title {i}\nOne & two {i}\nLast {i}\nShared by all"
    assert [found[i].text for i in (50, 51, 52, None)] == ["Plain words", "", "loose text\nand more", ""]
    assert all(r.n_chars == len(r.text) for r in found.values())


def main_texts(spark, *bodies: str) -> list[str]:
    rows = [(i, "https://a.example/x", page(body)) for i, body in enumerate(bodies)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("edits", [[""] * 12, [f"<p>Edit {i}</p>" for i in range(12)]])
def test_copies_of_one_page_keep_their_text(spark, tag, edits):
    body = "<h1>Title</h1><p>A first and longer paragraph</p><blockquote>And a second one</blockquote>"
    texts = main_texts(spark, *(f"<{tag}>{body}{edit}</{tag}>" for edit in edits))
    assert all(t.startswith("Title\nA first and longer paragraph\nAnd a second one") for t in texts)


def test_wrappers_are_judged_by_what_they_hold(spark):
    article = "<div class='article-header'><h1>Title</h1></div><p>Some words of the article</p>"
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<form id=page>", "</form>"),
                       ("<div id='content-sidebar-wrap'><article>", "</article><div class=sidebar>Other</div></div>")):
        assert main_texts(spark, start + article + end) == ["Title\nSome words of the article"]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_anchors_and_quoted_signs_are_no_chrome(spark, tag):
    body = ("<h1>Title</h1><p>A first paragraph of some length</p><h2 id='related-work'>Related work</h2>"
            "<p id='notice-period'>Three months <img alt='a > b' src=x> at least</p><h2 id=sharing-data>Sharing data</h2>"
            "<p title=\"don't > do\">Only what's needed")
    expected = ("Title\nA first paragraph of some length\nRelated work\nThree months at least\nSharing data\n"
                "Only what's needed")
    assert main_texts(spark, f"<{tag}>{body}</{tag}>") == [expected]


def test_in_an_article_only_plain_names_are_foreign(spark):
    article = ("<h1>Dinner</h1><section class='menu'><p>Soup</p></section><div class='notice-text'>Closed on Monday</div>"
               "<div class='ad wide'>Buy</div><div class=comments><p>Nice!</p></div><aside>More</aside><p>End</p>")
    assert main_texts(spark, f"<article>{article}</article>") == ["Dinner\nSoup\nClosed on Monday\nEnd"]


@pytest.mark.parametrize("pages", [2, 12])
def test_texts_of_the_template_go_by_their_place(spark, pages):
    bodies = [f"<div class=c1><h1>Title {i}</h1><p>Words of page {i}</p><p>Shared by all</p><div class=c7>Fixed</div></div>"
              for i in range(pages)]
    assert main_texts(spark, *bodies) == [f"Title {i}\nWords of page {i}\nShared by all" for i in range(pages)]


def test_shortages_go_to_siblings_first():
    held = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 30}
    assert share_budget(held, {}, 200) == {("a", "x"): 10, ("a", "y"): 160, ("b", "x"): 30}
    assert share_budget(held, {("a",): 3.0}, 80) == {("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 20}
    assert share_budget(held, {}, 10**6) == held
    assert share_budget({}, {}, 5) == {}


def test_sources_meet_their_budgets(spark):
    rows = [(i, "t" * 40, "big" if i % 10 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, [F.col("source")], {}, budget=4000, seed=1)
    used = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("epochs") * F.col("n_tokens")).alias("n")).collect()}
    assert used == {"big": 2000, None: 2000}
    assert {r.epochs for r in mixed.where("source IS NULL").collect()} == {2}
    assert repeat_by_epochs(mixed).count() == 400
    assert mix_sources(docs.limit(0), [F.col("source")], {}).count() == 0


def test_stages_keep_columns_and_drop_what_they_reject(spark, documents):
    rng = random.Random(6)
    texts = [prose(rng, "en", 60) for _ in range(20)]
    same = prose(rng, "en", 94)  # two texts that share 0.82 of their shingles
    docs = documents([*enumerate(texts), (100, texts[0]), (101, texts[1] + " end"), (102, None), (103, "1 2 3"),
                      (200, f"{same} {prose(rng, 'en', 10)}"), (201, f"{same} {prose(rng, 'en', 10)}")])
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, corpus_pipeline.staged(stage(spark, docs, ""), "test")
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {*range(20), 100, 101, 200, 201}
    assert kept[1] == {*range(1, 20), 100, 101, 200, 201}
    assert kept[2] == {*range(1, 20), 100, 200}
