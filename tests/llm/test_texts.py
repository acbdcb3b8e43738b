"""Decontamination, packing, extraction, quotes, classifiers and language.  All texts are made up."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import extraction, language, packing, quality, quotes, toxicity
from starwright.llm.decontamination import benchmark_matches

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def test_benchmark_windows_are_found_whole(spark):
    docs = spark.createDataFrame([
        (1, f"before {ITEM.upper()}, after", 0), (2, "alpha beta gamma delta epsilon zeta eta theta iota", 0),
        (3, "Short-item here; solo", 0), (4, None, 0), (5, "", 0), (6, "SHORT item short item", 0)],
        "doc_id long, text string, m int")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, "short item"), (12, None), (13, "solo"),
                                   (None, "here")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.spans, r.items) for r in benchmark_matches(docs, items).collect()}
    assert found == {1: (14, [1, 13], [10]), 2: (9, [], []), 3: (4, [0, 2, 3, 4], [11, 13]),
                     4: (0, [], []), 5: (0, [], []), 6: (4, [0, 4], [11])}
    assert benchmark_matches(docs, items.limit(0)).where(F.size("spans") > 0).isEmpty()
    assert benchmark_matches(docs.limit(0), items).isEmpty()


def test_benchmark_matches_equal_a_search_for_every_window(spark):
    """Texts over three words, so that windows overlap, repeat and share their shingles."""
    rng = random.Random(3)
    text = lambda most: " ".join(rng.choice(["a", "B", "é"]) for _ in range(rng.randrange(most)))
    docs = [(i % 70 or None, text(40)) for i in range(80)] + [(7, text(4000)), (8, None)]
    items = [(i % 25, text(9)) for i in range(30)]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("B", "b"))
    windows = {(i, tuple(w[at:at + 5])) for i, t in items if (w := cut(t)) for at in range(max(len(w) - 4, 1))}

    def expected(doc_id, t):
        words, hit, ids = cut(t), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item)
        return doc_id, len(words), tuple(sorted(hit)), tuple(sorted(ids))

    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string").withColumn("window", F.lit(1)),
                            spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    covered = lambda s: tuple(i for lo, hi in zip(s[::2], s[1::2]) for i in range(lo, hi))
    assert Counter((r.doc_id, r.n_words, covered(r.spans), tuple(r["items"])) for r in got) == Counter(
        expected(*doc) for doc in docs)


def test_packing_is_an_exact_round_trip(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    definition = packing.vocabulary()
    texts = [None, "", "It's 3.5%, don't!", "naïve “quotes” 'tis", "<|endoftext|> x", "word " * 5000,
             "\x1cdog cat á", *(f"text number {i} " * (i % 90) for i in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, definition).toPandas()
    plain = Tokenizer.from_str(definition)
    for doc, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert own.length.sum() == len(ids) and (own.start == own.length.cumsum() - own.length).all()
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
                   for p in own.itertuples())
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 2048 and (filled < 2048).sum() <= 3


def test_wrappers_generalise_over_the_pages_of_a_host(spark):
    page = "<body><nav><li><a>Menu</a></nav><article><h1>T &amp; t</h1>{}</article><footer>f</footer>"
    rows = [(1, "http://a.b/1", page.format("<p>one<br>two <b>bold</b><p>three")),
            (2, "http://a.b/2", page.format("<p>x</p><div class='share'>no</div><ul><li>y<li>z</ul>")),
            (3, "http://a.b/3", None), (4, None, "<div>plain</div><div id='comments'>c</div>"), (5, "http://a.b/5", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_articles(pages).collect()}
    assert got == {1: "T & t\n\none two bold\n\nthree", 2: "T & t\n\nx\n\ny\n\nz", 3: "", 4: "plain", 5: ""}
    wrapper = json.loads(extraction.infer_wrappers(pages.where("page_id < 3")).first().wrapper)
    assert "(<p>#</p>)+(<div.share>#</div.share>)?(<ul>(<li>#</li>)+</ul>)?" in extraction.expression(wrapper)


def test_marking_words_do_not_hide_the_article(spark):
    pages = [
        "<body class='home right-sidebar'><p>one</p></body>",
        "<body><main class='has-header'><p>two</p></main></body>",
        "<body><article id='share-prices' class='related'><p>three</p></article></body>",
        "<div class='menu'><main><p>four</p><div class='ad big'>no</div></main></div><p>no</p>",
        "<div class='widget'>no<article><p>five</p></article></div>",
        "<article><p>six</p></article><div class='comments'><article>no</article></div>"]
    rows = [(i, f"http://host{i}/", page) for i, page in enumerate(pages)]
    got = extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in got.orderBy("page_id").collect()] == ["one", "two", "three", "four", "five", "six"]


def test_text_that_all_pages_of_a_host_repeat_is_template(spark):
    plain = "<div>Top bar</div><h2>Method</h2><div>{}</div><div class='disclaimer'>No advice.</div>"
    rows = [(i, "http://c.d/", plain.format(f"text {i}")) for i in range(3)]
    # Copies of one page do not make its text a template, nor do pages without text.
    rows += [(i, "http://e.f/", plain.format("alone")) for i in range(3, 6)] + [(6, "http://c.d/", None)]
    got = extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert [r.text for r in got.orderBy("page_id").collect()] == [
        *(f"Method\n\ntext {i}" for i in range(3)), *["Top bar\n\nMethod\n\nalone\n\nNo advice."] * 3, ""]


def test_articles_keep_the_headings_and_phrases_that_they_share(spark):
    recipe = ("<div>Cookies help us.</div><article><h2>Ingredients</h2><p>{}</p><h2>Method</h2><p>Stir well.</p>"
              "</article>")
    rows = [(i, "http://a.b/", recipe.format(f"{i} eggs")) for i in range(4)]
    rows += rows[:1] + [(4, "http://a.b/", recipe.format("salt " * 50_000))]  # a repeated row and a very long page
    got = extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = ["0 eggs", "0 eggs", "1 eggs", "2 eggs", "3 eggs", ("salt " * 50_000).strip()]
    assert [r.text for r in got.orderBy("page_id").collect()] == [
        f"Ingredients\n\n{text}\n\nMethod\n\nStir well." for text in want]


def test_quotes_lead_to_their_originals(spark):
    rows = [(1, 0, "a", "Where is it?\nI looked."), (1, 1, "b", "> where  is it?\n\nOn the table."),
            (1, 2, "a", "b wrote:\n> On the table.\n>> Where is it?\nThanks"), (1, 3, "c", "> never said\nHm"),
            (2, 0, "a", None)]
    got = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.position, r.reply_to, r.text) for r in got.collect()) == [
        (1, 1, None, "Where is it?\nI looked."), (1, 2, 0, "\nOn the table.".strip()),
        (1, 3, 1, "Thanks"), (1, 4, None, "Hm"), (2, 1, None, "")]


def test_alternating_threads_are_told_apart(spark):
    rows = [(1, 0, "a", "Tea?"), (1, 1, "b", "Rain today."), (1, 2, "c", "> Tea?\nYes."), (1, 3, "d", "> Rain today.\nOh."),
            (1, 4, "a", "> Yes.\nHere."), (1, 5, "b", "> Oh.\nIndeed."), (1, 6, "c", "> Here.\n" + "Thanks " * 50_000)]
    got = quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [r.turn for r in got.orderBy("position").collect()] == [0, 2, 4, 6, 1, 3, 5]
    assert quotes.link_quotes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def labelled(spark, good, bad):
    rows = [(i, (good if i % 2 else bad)(i), i % 2) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxic_passages_raise_the_score(spark):
    def clean(i):
        return " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(60))

    model = toxicity.fit(labelled(spark, lambda i: clean(i) + " grubby oaf " + clean(i + 1), clean))
    texts = spark.createDataFrame([("you Grubby, OAF " + clean(3),), (clean(5),), ("",), (None,)], "text string")
    toxic, fine, empty, null = [r.t for r in texts.select(toxicity.toxicity(F.col("text"), model).alias("t")).collect()]
    assert toxic.score >= toxicity.THRESHOLD > fine.score >= empty.score == null.score
    assert toxic.passages[0].start == 1 and toxic.passages[0].end == 3


def test_all_maximal_segments_are_found():
    assert toxicity.maximal_segments([0, 2, 40], [5.0, 5.0, 5.0], -1.0) == [(0, 3, 9.0), (40, 41, 5.0)]


def test_quality_rules_separate_junk(spark):
    model = quality.fit(labelled(spark, lambda i: f"A plain sentence, number {i}. " * 5, lambda i: f"$$ {i} ## !! " * 9))
    texts = spark.createDataFrame([("Another plain sentence, here. " * 5,), ("$$ x ## !! " * 9,), (None,)], "text string")
    good, junk, null = [r.q for r in texts.select(
        quality.quality(quality.text_statistics(F.col("text")), model).alias("q")).collect()]
    assert good > 0.5 > junk and 0 <= null <= 1


def test_language_of_code_switched_text(spark):
    def text(syllables, i):
        return " ".join(syllables[(i + k * k) % 5] + syllables[(i * k) % 5] for k in range(80))

    kinds = [["the", "ing", "and", "wh", "ed"], ["ão", "ción", "que", "ll", "os"]]
    table, moves = language.fit([text(kinds[i % 2], i) for i in range(200)], [i % 2 for i in range(200)], 2)
    assert moves[0, 0] > moves[0, 1] and moves[1, 1] > moves[1, 0]
    mixed = text(kinds[0], 901) + " " + text(kinds[1], 902) + " " + text(kinds[1], 903)
    rows = spark.createDataFrame([(text(kinds[0], 900),), (mixed,), ("12 — 34",), (None,)], "text string")
    got = [r.p for r in rows.select(language.identify(F.col("text"), ["en", "es"], table, moves, spark).alias("p")).collect()]
    assert [p.lang_pred for p in got] == ["en", "es", "und", "und"] and 0.5 < got[1].score < 0.8


def test_a_language_of_long_texts_only_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 40)
    monkeypatch.setattr(language, "TRAINING_CHARS", 300)
    rows = [(i, "the house and the garden " * 3, "en") for i in range(300)]
    rows += [(1000 + i, "la casa y el jardín de la abuela " * 400, "es") for i in range(10)]
    rows += [(2000, None, "fr"), (2001, "x", None)] + rows[:1]
    sample = language.training_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(sample) == 40 and sum(r.lang == "es" for r in sample) == 10
    assert max(len(r.text) for r in sample) == 300
