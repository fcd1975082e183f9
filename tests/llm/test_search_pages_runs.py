"""Lexical search, main text of pages and periodic runs against brute force, on small odd rows.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stageflow.llm import lexical_search, main_text, periodic_runs, queries


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents with extra columns named like the operators' own; some repeat themselves, one is very long."""
    rng = random.Random(8)
    words = ["river", "Stone", "wind,", "açaí", "don't", "x", "1234", "日本語", "tree.\nNext", "İ"]
    texts = [" ".join(rng.choice(words[:rng.choice([1, 2, 10])]) for _ in range(rng.choice([1, 7, 50]))) for _ in range(60)]
    texts += [None, "", "  \t", "a b " * 9 + "a", "x " + "q r s " * 5 + "q r", texts[4], "river\x1cstone " * 30, "deep blue sea " * 30_000]
    rows = [(i, t, "n", i, 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "river river stone", "n", 0, 0, 0)],
                                 "doc_id long, text string, term string, score long, rank long, _id long")


def test_search_ranks_as_brute_force_does(spark, docs, monkeypatch):
    asked = [(1, "River stone, WIND"), (2, "river stone açaí"), (3, "river stone 1234 nowhere"), (4, None), (5, "..."), (6, "river stone wind x"),
             (7, "don't tree next"), (7, "river"), (8, "日本語")]
    items = spark.createDataFrame([(i, t, 1) for i, t in asked], "item_id long, text string, doc_id long")
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(t or "")]
    counted = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    n_docs = sum(bool(c) for _, c in counted)
    all_terms = sum(sum(c.values()) for _, c in counted)
    expected = []
    for item in {i for i, _ in asked}:
        asked_terms = {w for i, t in asked if i == item for w in terms(t)}
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in d for _, d in counted) + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in asked_terms if w in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:10], 1)]
    for items_at_once, cells in ((1000, 8_000_000), (3, 100)):  # one group of items and few blocks, then several and many
        monkeypatch.setattr(lexical_search, "ITEMS", items_at_once)
        monkeypatch.setattr(lexical_search, "CELLS", cells)
        assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == sorted(expected)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_and_are_fewer():
    rng = random.Random(2)
    items = [set(rng.sample(range(12), rng.randrange(1, 9))) for _ in range(40)]
    nodes, parts = lexical_search.shared_sums(items, 12)
    made = [Counter([t]) for t in range(12)]
    for of in nodes:
        made.append(sum((made[n] for n in of), Counter()))
    for item, part in zip(items, parts, strict=True):
        assert sum((made[n] for n in part), Counter()) == Counter(item)
    additions = sum(len(p) - 1 for p in [*nodes, *parts])
    assert additions < 0.8 * sum(len(i) - 1 for i in items)


def plain_runs(words, min_length=6, min_periods=4):
    found = {}
    for p in range(1, len(words) // min_periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(min_length, min_periods * p):
                found.setdefault((i, j + p - i), p)
            i = max(j, i + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force(docs):
    short = docs.filter("doc_id is null or doc_id < 67")
    got = {r.doc_id: r for r in periodic_runs.find_runs(short).collect()}
    some = 0
    for row in short.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = plain_runs(words)
        some += len(runs)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        r = got[row.doc_id]
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert some > 10
    assert periodic_runs.find_runs(docs).count() == docs.count()
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_run_digests(docs):
    rows = {r.doc_id: r for r in queries.periodic_passages(docs).collect()}
    r = rows[63]  # "a b a b ... a": 19 words of period 2
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert r[1:] == (1, 0, 19, 2, 9500, digest("0,19,2\n"), digest("a b"))
    assert rows[61][1:] == (0, None, None, None, None, digest(""), digest(""))
    long = rows[67]  # a text of 90,000 words
    assert (long.n_runs, long.length, long.period, long.collapsed_sha256) == (1, 90_000, 3, digest("deep blue sea"))


ARTICLE = "<h1>On rivers &amp; stones</h1><p>Rivers  move\n stones, and stones <b>shape</b> rivers.<br>It takes time.<p>Most of it happens in spring, when the water is high.</p>"
ARTICLE_TEXT = ("On rivers & stones\nRivers move stones, and stones shape rivers. It takes time.\n"
                "Most of it happens in spring, when the water is high.")
COOKIES = "We and our partners store information on your device, read it again and measure how you use this site, for as long as you stay with us. " * 3


def page(body, menu="<nav><a href='/'>Home</a> <a href='/a'>All</a></nav>"):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{menu}"
            f"<header><h1>Site</h1></header><div class='ad-box'>Buy now.</div>{body}<footer>&copy; Site</footer></body></html>")


def test_page_text_leaves_furniture_out(spark):
    pages = [
        page(f"<article>{ARTICLE}<div class='comments'><p>Nice text, thank you very much for it!</p></div></article>"),
        page(f"<div id='wrap'><div class='post-17'>{ARTICLE}</div><div class='sidebar'>Other texts</div></div>"),
        page(f"<form id='frame'><main>{ARTICLE}</main></form><form><label>Your name</label></form>"),
        page(f"<main><article><header>{ARTICLE}</header></article><aside>See also</aside></main>"),
        f"<p>{ARTICLE}",
    ]
    rows = [(i, f"http://host{i}.example.com/", h, "x", 0) for i, h in enumerate(pages)]
    rows += [(10, None, None, "x", 0), (11, "nonsense", "", "x", 0), (12, None, "<![a[<div", "x", 0), (13, None, "<nav>Menu</nav>", "x", 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, place int")
    got = {r.page_id: r.text for r in main_text.extract(table).collect()}
    assert got == {**{i: ARTICLE_TEXT for i in range(5)}, 10: "", 11: "", 12: "", 13: ""}
    assert main_text.extract(table.limit(0)).count() == 0


def test_pages_follow_the_path_that_their_host_agrees_on(spark):
    template = "<div class='x1'>{}</div><div class='body'>{}</div>"
    rows = [(i, f"https://Www.example.com:80/{i}", page(template.format("", ARTICLE * 4))) for i in range(6)]
    # Alone, this page's long notice would pass for its text.
    rows.append((6, "https://www.example.com/6", page(template.format(COOKIES, "<p>Short news."))))
    alone = main_text.Page(rows[6][2])
    assert "partners" in alone.text(alone.containers[alone.main_container()][1])
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[6] == "Short news."
    assert got[0] == "\n".join([ARTICLE_TEXT] * 4)


def test_very_long_pages(spark):
    table = spark.createDataFrame([(1, "http://a.example.com", "<article>" + "<p>word</p>" * 100_000), (2, None, "<div>" * 50_000 + "text")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.n for r in main_text.extract(table).select("page_id", F.length("text").alias("n")).collect()}
    assert got == {1: 5 * 100_000 - 1, 2: 4}
