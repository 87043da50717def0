"""Tokens, licences, page texts, languages and toxicity on rows made up for these tests."""

import os
import random
import time

import pytest

from habitmart.llm import html_text, language, licences, queries, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "\n\n  \t", "a", "<|endoftext|>", "naïve café — 東京 🙂👩‍👩‍👧", "it's  we'll x", "\x00�", "ab" * 40_000, "aaaaaaaaab abababa", "१२३ x² Ⅷ"]


def test_licences_by_sentences_and_rules(spark):
    notice = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    rows = [
        (1, "Words.\nLicensed under the Apache License,\nVersion 2.0 (the \"License\"); more."),
        (2, "Released under the MIT License. All rights reserved."),
        (3, next(s for s, i in licences.SENTENCES.items() if i == "mit-grant").capitalize() + ":\n\n" + notice),
        (4, notice),  # a sentence without its neighbour makes no licence
        (5, "You need a fishing licence here. Nothing else."),
        (6, None), (7, ""),
    ]
    found = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[i]["licences"] for i in range(1, 8)] == [["Apache-2.0"], ["MIT", "all-rights-reserved"], ["MIT"], [], [], [], []]
    assert found[5]["unknown_sentences"] == ["You need a fishing licence here"] and not found[2]["unknown_sentences"]
    span = found[2]["licence_sentences"][0]
    assert rows[1][1][span["start"]:span["end"]] == "Released under the MIT License"


@pytest.mark.parametrize("text, found", [
    ("SPDX-License-Identifier: MIT\nint x;", ["MIT"]), ("This project is licensed under the MIT License - see LICENSE", ["MIT"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]), ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
])
def test_short_licence_notices(text, found):
    assert licences.licences_of([s for s, _, _ in licences.known_sentences(text)]) == found


def test_bsd_with_a_named_holder():
    sentences = {i: s for s, i in licences.SENTENCES.items()}
    text = ". ".join(sentences[i] for i in ("bsd-grant", "bsd-source", "bsd-binary")) + ". "
    last = sentences["bsd-endorse"].replace("anyone", "Example Inc.")
    known = licences.known_sentences(text + last + ".")
    assert licences.licences_of([s for s, _, _ in known]) == ["BSD-3-Clause"] and not licences.unknown_sentences(text + last + ".", known)


def test_long_texts_about_licences_take_time_in_proportion():
    for text in ("license " * 120_000, "licensed under " * 60_000, "The licence. " * 80_000):
        start = time.process_time()
        found = licences.unknown_sentences(text, licences.known_sentences(text))
        assert time.process_time() - start < 30 and len(found) == 1 and len(found[0]) in (len(text) - 1, len("The licence"))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>A  title</h1></header><p>First&nbsp;text &amp; more<br>here.<p>Second <b>bold</b> text.
<aside>Side</aside><form><input value="x>y">Name</form><p>Short.</p></article>
<section id="comments"><p>A reader's long comment, longer than anything else in here, and more of it.</p></section>
<div class="ad">Buy now</div><footer>&copy; Me</footer></body></html>"""


@pytest.mark.parametrize("page, text", [
    (PAGE, "A title\nFirst text & more here.\nSecond bold text.\nShort."),
    ("<p>One</p><p>Cut of", "One\nCut of"), ("<p>One</p><p cla", "One"), ("plain 1 < 2 text", "plain 1 < 2 text"),
    ("", ""), (None, ""), ("<nav>Menu</nav>", ""), ("<div><!-- x --><!-- never closed <p>y</p>", ""),
])
def test_main_text(spark, page, text):
    found = html_text.extract_main_text(spark.createDataFrame([(1, page, "old")], "page_id int, html string, TEXT string"))
    assert found.columns == ["page_id", "html", "text"] and found.first()["text"] == text


@pytest.mark.parametrize("element", ["article", "main"])
def test_an_article_is_kept_whole(element):
    linked = [f'<p><a href="/{i}">Linked {i}</a></p>' for i in range(6)]
    inner = f"<header><h1><a href='/'>Headline</a></h1></header>{linked[0]}<p>{'long ' * 400}</p>{''.join(linked[1:5])}<aside>Side</aside><p>The end.</p>{linked[5]}"
    page = f"<ul><li><a href='/x'>Elsewhere</a></li></ul><{element}>{inner}</{element}><div><a href='/y'>More</a></div><div></div><p>Small print</p>"
    lines = html_text.main_text(page).split("\n")
    assert lines[:3] == ["Headline", "Linked 0", ("long " * 400).strip()]
    assert lines[3:9] == ["Linked 1", "Linked 2", "Linked 3", "Linked 4", "The end.", "Linked 5"]


@pytest.mark.parametrize("page, text", [
    ('<div class="layout has-sidebar"><article><p>Main text here</p></article></div>', "Main text here"),
    ('<div class="sidebar"><main><p>In</p></main><nav>Menu</nav></div>', "In"),
    ('<article><p>In</p></article><div class="related"><article>Teaser</article></div>', "In"),
    ('<p class="notice">Note<p>Main text here</p><p>More</p>', "Main text here\nMore"),
    ('<div><p class="ad">Buy now<div>Main text here</div><p>More</p></div>', "Main text here\nMore"),
    ('<ul><li class="ad">Buy<li>Item</ul><table><tr class="notice"><td>Note<tr><td>Cell<td>Two</table>', "Item\nCell\nTwo"),
    ('<article><h2 id="related-work">Related work</h2><div class="share-price">12 EUR</div></article>', "Related work\n12 EUR"),
    ('<div><h1><a href="/">Headline</a></h1><p>Text</p></div>', "Headline\nText"),
    (f"<p>Intro</p>{'<p><a>1</a></p>' * 3}<p>{'long ' * 300}</p>", "Intro\n" + ("long " * 300).strip()),
    ('<p>One <span class="ad">buy <span>this</span> now</span> two</p>', "One two"),
    ("<b>One<p>two</b> three</p><p>four", "One\ntwo three\nfour"),
])
def test_markup_around_the_text_takes_none_of_it(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<tr><td>x", "<div>a", "<span>a", "<a href=x>b", "<li><ul>", "<div class=ad>a", "</b></p>"])
def test_unclosed_elements_take_time_in_proportion(piece):
    seconds = []
    for n in (5_000, 40_000):
        start = time.process_time()
        html_text.main_text("<p><table><tr><td>" + piece * n)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 30 * seconds[0] + 0.5  # 64 times if it grew with the square


def _sentences(words, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words.split(), k=20)) for _ in range(n)]


def test_evidence_outweighs_a_wrong_declaration(spark):
    english, german = "the and with this from have they would there which", "der und mit dieser von haben sie würde dort welche"
    rows = [(i, t, "en", "a.example.uk", "example.uk", "uk") for i, t in enumerate(_sentences(english, 60, 1))]
    rows += [(100 + i, t, "de", "b.example.de", "example.de", "de") for i, t in enumerate(_sentences(german, 60, 2))]
    rows += [(200, _sentences(german, 1, 3)[0], "en", "b.example.de", "example.de", "de"), (201, None, None, "b.example.de", "example.de", "de"),
             (202, "1234 !", None, None, None, "uk"), (203, "", None, None, None, None), (204, _sentences(english, 1, 5)[0], None, None, None, None)]
    frame = spark.createDataFrame(rows, "id int, text string, declared string, host string, domain string, suffix string")
    found = {r["id"]: r for r in language.identify(frame, "text", "declared", "suffix", "host", "domain").collect()}
    assert len(found) == len(rows)
    assert all(r["language"] == ("en" if i < 100 else "de") for i, r in found.items() if i < 200)
    assert [found[i]["language"] for i in (200, 201, 202, 204)] == ["de", "de", "en", "en"]
    assert found[201]["text_language"] is None and all(0 < r["probability"] <= 1 + 1e-9 for r in found.values())


def test_declarations_that_are_no_languages_are_not_fitted(spark):
    rows = [("the river", "en-GB"), ("der fluss", "de")] + [("junk", f"x{i}") for i in range(1000)]
    languages, table = language.fit_text_model(spark.createDataFrame(rows, "text string, declared string"), "text", "declared")
    assert languages == ["de", "en"] and len(table) == 2


def test_a_rare_language_is_fitted_among_many_texts(spark):
    english, german = "the and with this from have they would there which", "der und mit dieser von haben sie würde dort welche"
    rows = [(t, "en") for t in _sentences(english, 3000, 7)] + [(t, "DE") for t in _sentences(german, 3, 8)]
    languages, table = language.fit_text_model(spark.createDataFrame(rows, "text string, declared string"), "text", "declared", rows=20)
    assert languages == ["de", "en"]
    likeliest = [table[:, language.trigram_buckets(t)].sum(axis=1).argmax() for t in (*_sentences(german, 5, 9), *_sentences(english, 5, 9))]
    assert likeliest == [0] * 5 + [1] * 5


def test_a_declaration_after_a_long_comment_counts(spark, tmp_path):
    notice = f"<!-- <html lang='fr'> {'notice ' * 2000}-->"
    rows = [(1, "http://a.example/", f"{notice}\n<html class='x' lang='de-AT'><p>Text</p>"), (2, "http://a.example/", "<p>Text</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r["declared"] for r in queries.page_languages(spark, str(tmp_path)).collect()}
    assert found == {1: "de", 2: None}


def test_languages_without_any_declaration(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "id int, text string, declared string")
    assert language.identify(frame, "text", "declared").first()["language"] is None


def test_unseen_misspellings_score_as_toxic(spark):
    pick = random.Random(6)
    plain = ["".join(pick.choices("aeiounrstl", k=pick.randrange(3, 8))) for _ in range(300)]
    insults = [f"grumbl{end}" for end in ("o", "er", "ix", "ast", "unk", "ed")]  # made up for the test

    def text(toxic, words):
        chosen = pick.choices(plain, k=40)
        return " ".join(chosen + (pick.sample(words, k=pick.randrange(2, 4)) if toxic else []))

    rows = [(i, text(i % 4 == 0, insults)) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(2000)] + [(None, 1), (5, None), (7, 1)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    new = spark.createDataFrame([(i, text(i % 2 == 0, ["GRUMBLaz", "grumbloff", "grumblix!"])) for i in range(100)] + [(101, None), (103, ""), (105, "?!")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity.score(new, model).collect()}
    right = sum((found[i] >= 0.7) == (i % 2 == 0) for i in range(100))
    assert right >= 95
    assert found[101] == found[103] == found[105] < 0.7 and all(0 <= s <= 1 for s in found.values())


def test_a_model_without_both_classes_scores_their_share(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = toxicity.fit(nothing, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(nothing, model).count() == 0
    assert toxicity.score_text(model, "some words") < 0.7
