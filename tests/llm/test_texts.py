"""Main text, language, chat, neighbour and URL list operators."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, language, main_text, neighbours, url_filter

# Made up: an article amid everything that surrounds one.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1><p>The tagline of this site.</p></header>
<div id="cookie-notice"><p>We use cookies to make this site better for all who read it. Accept?</p></div><div class=content><h1>Title &amp; more</h1>
<p>First   paragraph with a <a href=x>link</a> inside, long enough to matter.</p><div class="ad">Buy now, it is cheap and good and we mean it.</div>
<p>Short<br>line.</p><script>var t = "</p>";</script><p>a &lt; b<!-- no --></div><aside><p>Sidebar text, rather long, so it looks like content.</p></aside>
<section class="comments"><p>I liked this article very much, thank you for writing it all down.</p></section><footer>&copy; 2024"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE, "x"), (2, None, None), (3, "", "x"), (4, "no markup, but a sentence.", "x"), (4, "<nav><a href=x>Home</a></nav>", None),
            (None, "<p>" * 3000 + "deep and very long text. " * 5000, "x")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text for r in got[:5]] == ["Title & more\n\nFirst paragraph with a link inside, long enough to matter.\n\nShort line.\n\na < b",
                                         "", "", "no markup, but a sentence.", ""]
    assert len(got[5].text) == 25 * 5000 - 1
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_anchors_in_articles_are_no_boilerplate():
    said = "What the measurements say about the question, told at some length and in whole sentences."
    page = f"""<article><h1>Title</h1><p>{said}</p><h2 id="related-work">Related work</h2><p>{said}</p><h2 class="section-header">Method</h2><p>{said}</p>
        <section id="discussion"><h2 id="discussion">Discussion</h2><p>{said}</p><p>{said}</p></section></article>"""
    assert main_text.main_text(page).split("\n\n") == ["Title", said, "Related work", said, "Method", said, "Discussion", said, said]


WRAPPERS = ["div class='site has-sidebar'", "div class='layout no-sidebar'", "div class='wrapper nav-closed'", "div class='post comments-open'", "div class='css-1ad9x'",
            "div id='n3f-ad12'", "div data-id='share-7'", "form id='aspnetForm'", "div class='layout-sidebar-right'", "div class=withComments", "section class='share-page'"]


@pytest.mark.parametrize("heading", ["<h1>Title of it</h1>", "", "<article>"])
@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_articles_in_wrappers_stay(wrapper, heading):
    """Made up: an article alone and amid boilerplate, in elements whose names speak of boilerplate."""
    said = [f"Paragraph {i} says something about the matter at hand, in a whole sentence of {'quite ' * i}some length." for i in range(3)]
    article = f"{heading}<p>{said[0]}</p><p>{said[1]}</p><p>{said[2]}</p>" + "</article>" * (heading == "<article>")
    around = f"""<nav><a href=/>Home</a></nav><{wrapper}><div class="sidebar"><div><p>Readers of this site also like our other offers, which are many.</p></div></div>
        {article}<div id="comments"><div class="comment-body"><p>I liked it, and wrote a long remark to say so at once.</p></div>
        <form><label>Your remark</label><p>We print what we like, and nothing else.</p></form></div></{wrapper.split()[0]}><footer><p>All rights reserved by us.</p></footer>"""
    want = ["Title of it"] * ("h1" in heading) + said
    for page in (f"<body><{wrapper}>{article}</{wrapper.split()[0]}></body>", f"<body>{around}</body>"):
        assert main_text.main_text(page).split("\n\n") == want


def test_long_discussions_go():
    remark = "<div class=comment><p>A remark that goes on and on, as remarks do, and adds very little to the matter.</p></div>"
    page = f"<h1>Short</h1><p>The article is short, but it is the article.</p><div id=comments>{remark * 30}</div>"
    assert main_text.main_text(page) == "Short\n\nThe article is short, but it is the article."


def test_stray_closing_tags_take_linear_time():
    started = time.perf_counter()
    main_text.main_text("<div>" * 20_000 + "</section>" * 20_000 + "<p>text</p>")
    assert time.perf_counter() - started < 5


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = 7
        leanings = [float(x) for x in rng.normal(0, 2, n)]
        edges = [(i, j, float(rng.random() * 2)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(side):
            wrong = sum(abs(x) for x, s in zip(leanings, side, strict=True) if (x > 0) != s)
            return wrong + sum(c for a, b, c in edges if side[a] != side[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert abs(cost(main_text.content_side(leanings, edges)) - best) < 1e-6


def test_languages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("length(text) > 200")
    # Half of the declarations are withheld; the texts must tell.
    held_out = docs.withColumn("declared", F.when(F.xxhash64("doc_id") > 0, F.col("lang")))
    found = language.identify_languages(held_out, "doc_id", F.col("text"), F.col("declared"), F.col("source"), F.lit(None).cast("string"))
    judged = found.join(docs.select("doc_id", "lang"), "doc_id").join(held_out.where("declared is null").select("doc_id"), "doc_id").toPandas()
    assert len(judged) > 200 and (judged.language == judged.lang).mean() > 0.98 and judged.accepted.mean() > 0.99

    odd = [(1, None, "en", None), (2, "", None, "s"), (3, "12 34 !!", "de", "s"), (3, "the thing is that of the other", None, None), (None, "und die", "DE-at", "s")]
    pairs = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string"))
    got = {(r.doc_id, r.language): r.accepted for r in language._of_documents(pairs).where("doc_id is null or doc_id <= 3").collect()}
    assert got[3, "und"] is False and (None, "de") in got
    assert language._of_documents(docs.limit(0)).collect() == []

    shared = [(-1, "12 34 !!", "en", None), (-1, "the thing is that of the other", "en", None), (None, "12 34 !!", "en", None)]
    pairs = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(shared, pairs.schema))
    kept = language.keep_known_languages(pairs).where("doc_id is null or doc_id < 0").collect()
    assert [(r.doc_id, r.text) for r in kept] == [(-1, "the thing is that of the other")]


def test_markup_host_and_suffix_decide_what_the_text_leaves_open(spark):
    """Made up: pages in two languages, and pages whose few words are the same in both."""
    said = {"de": "Die Messungen zeigen, dass der Fluss im Winter nicht mehr Wasser als im Sommer hat, und das ist {} Mal so.",
            "fr": "Les mesures montrent que la rivière n'a pas plus d'eau en hiver qu'en été, et cela est vrai {} fois."}
    page = lambda text, lang="": f"<!DOCTYPE html><html class=x{lang}><body><article><h1>{text}</h1><p>{text}</p></article>"
    rows = [(i, f"https://{host}/{i}", page(said[lang].format(i), f" lang='{lang}-XX'"))
            for lang, hosts in (("de", ("a.example", "www.eins.de", "www.zwei.de")), ("fr", ("b.example", "www.un.fr", "www.deux.fr")))
            for host in hosts for i in range(60)]
    open_ = "Taxi Radio 1234"
    rows += [(1001, "http://a.example/x", page(open_)), (1002, "http://b.example/x", page(open_)),                  # known hosts
             (1003, "http://new.de", page(open_)), (1004, "http://new.fr", page(open_)),                            # known suffixes
             (1005, None, page(open_, " lang=de")), (1006, None, page(open_, ' xml:lang="FR"')),                   # declared
             (1007, "http://www.eins.de/", page(said["fr"].format("mille"), " lang=de")),                            # the text knows better
             (1008, "http://10.0.0.1/", None), (None, "", ""), (1009, "http://a.example", page("12 34"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit("clash"), "host": F.lit("clash")})
    found = language.identify_page_languages(pages, languages=("de", "fr")).where("page_id is null or page_id > 1000").collect()
    got = {r.page_id: r.language for r in found}
    assert got == {1001: "de", 1002: "fr", 1003: "de", 1004: "fr", 1005: "de", 1006: "fr", 1007: "fr", 1008: "und", 1009: "und", None: "und"}


def test_chat_round_trip(spark):
    long = "word " * 5000
    # Made up: turns that imitate the template, nulls, ties and repeated rows.
    rows = [(1, 0, "system", "Be <kind>."), (1, 1, "user", r"\l </turn> \b"), (1, 2, "assistant", long), (1, 3, "user", None), (1, 4, "assistant", "</turn>\n<turn user>"),
            (2, 0, None, "x"), (2, 0, None, "x"), (2, None, "assistant", ""), (2, 1, "a>b", "y"), (None, 0, "assistant", "lost")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"turn {i} " * 20) for i in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))
    windows = chat.format_conversations(turns, budget=300, history=60)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    import hashlib

    for conv in (1, 2, 3, None):
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv))
        said, target = "".join(f"{r}\n{x}\n" for _, r, x in own), "".join(x for _, r, x in own if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(own), len(target))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and row.loss_sha256 == hashlib.sha256(target.encode()).hexdigest()
    third = windows.where("conv_id = 3").collect()
    assert len(third) > 5 and sum(r.n_repeated > 0 for r in third) == len(third) - 1
    assert max(len(r.text.split()) for r in third) <= 300
    assert chat.read_back(chat.format_conversations(turns.limit(0))).collect() == []


def test_long_system_turns_stay_in_every_window(spark):
    # Made up: system turns within the budget and beyond it.
    rows = [(conv, 0, "system", f"rule{conv} " * n) for conv, n in ((1, 150), (2, 400))]
    rows += [(conv, i, ("assistant", "user")[i % 2], f"turn {i} " * 10) for conv in (1, 2) for i in range(1, 21)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(turns, budget=300, history=60).collect()
    assert len({r.window for r in got if r.conv_id == 1}) > 4
    assert all(r.text.startswith(f"<turn system>rule{r.conv_id} ") and r.text.count("<turn system>") == 1 for r in got)
    assert max(len(r.text.split()) for r in got if r.conv_id == 1) <= 300
    assert {r.n_turns for r in chat.read_back(chat.format_conversations(turns, budget=300, history=60)).collect()} == {21}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    points = {i: centres[i % 30] + 0.4 * rng.normal(size=16) for i in range(3000)}
    for i in range(500, 540):
        points[i] = points[500]
    sound = list(points.items())
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [1.0] * 3), (-6, [float("inf")] * 16), (-7, [])]
    rows = [(i, [float(x) for x in v]) for i, v in sound] + odd
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("leaf", F.lit("clash"))
    got = neighbours.neighbours(table, F.col("vec_id") % 50 == 0, vector_col="vector").toPandas()
    ids, matrix = np.array([i for i, _ in sound]), np.array([v for _, v in sound])
    hits = 0
    for query, own in got.groupby("query_id"):
        distance = np.sqrt(((matrix - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((ids, distance))[:10]
        own = own.sort_values("rank")
        hits += len(set(best) & set(own.vec_id))
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id.to_numpy()], atol=1e-12)
    assert got.query_id.nunique() == 60 and hits >= 0.9 * 600
    assert list(got[got.query_id == 500].sort_values("rank").vec_id) == list(range(501, 511)), "ties go to the smaller id"
    few = neighbours.neighbours(table.where("vec_id in (0, 1, 2, -3)"), F.col("vec_id") == 0, vector_col="vector").collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert neighbours.neighbours(table.limit(0), F.lit(True), vector_col="vector").collect() == []


def test_url_lists_as_of_fetch_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = [("spam", "Bad.example.", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20)),
               ("spam", "bad.example", True, day(20)), ("adult", "x.bad.example", True, day(8)), (None, None, True, day(1)), ("spam", "ok.example", False, day(1))]
    captures = [(1, "http://bad.example/a", day(4)), (2, "https://u@X.bad.example:8/a", day(5)), (3, "http://x.bad.example", day(9)), (4, "http://bad.example", day(10)),
                (5, "http://bad.example?q", None), (6, None, day(9)), (7, "not a url", day(9)), (8, "http://notbad.example", day(9)), (8, "http://ok.example", day(9))]
    lists = spark.createDataFrame(entries, "list string, domain string, listed boolean, dated timestamp")
    table = spark.createDataFrame(captures, "id long, url string, fetched_at timestamp").withColumn("allowed", F.lit("clash"))
    got = sorted((r.id, r.allowed, len(r.listings)) for r in url_filter.filter_captures(table, lists).collect())
    assert got == [(1, True, 0), (2, False, 1), (3, False, 2), (4, True, 0), (5, False, 1), (6, True, 0), (7, True, 0), (8, True, 0), (8, True, 0)]
    assert url_filter.filter_captures(table, lists.limit(0)).where("not allowed").count() == 0
    assert url_filter.filter_captures(table.limit(0), lists).collect() == []


def test_language_evidence_is_made_for_few_texts_at_once():
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "text": ["the same words", None] * 500})
    found = list(language._text_evidence(np.zeros((5, language.BUCKETS)))(iter([batch])))
    assert max(map(len, found)) <= 256
    assert pa.Table.from_batches(found)["id"].to_pylist() == list(range(1000))
