"""Web page operators over made-up pages."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from bunkhouse.llm.archives import archive_pages
from bunkhouse.llm.main_text import extract_main_text
from bunkhouse.llm.url_filter import Rule, build_cascade, contains, filter_urls

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body>
<div class="cookie-notice">We use cookies. <button>OK</button></div>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<main><h1>A &amp; B</h1><p>First <em>para</em>graph of the story, with   some words.</p>
<script>var x = "</p>";</script><div class="ad-banner">Buy now!</div><p>Second one,<br>which is longer than the first one was.</main>
<aside class="sidebar"><a href="/x">Related</a></aside>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I don't agree with this at all.</p></div></section>
<footer>&copy; {}</footer></body></html>"""
TEXT = "A & B First paragraph of the story, with some words. Second one, which is longer than the first one was."


def test_main_text_leaves_out_what_surrounds_it(spark):
    rows = [(1, PAGE.format(1), "x"), (2, None, "x"), (3, "", "x"), (4, "<" * 5000, "x"), (5, "<p" * 5000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = {r["page_id"]: r["main_text"] for r in extract_main_text(pages).collect()}
    assert found[1] == TEXT and found[2] == found[3] == "" and len(found) == 5
    assert extract_main_text(pages.limit(0)).count() == 0


def test_main_text_needs_no_end_tags_of_hidden_elements(spark):
    page = PAGE.format(1)
    start = "<main><h1>"
    pages = [
        page.replace("</head>", ""),
        page.replace("</head><body>", ""),
        page.replace("</head>", "<noscript><link rel=x>"),
        page.replace("</button>", ""),
        page.replace(start, "<main><select><option>One<option>Two<h1>"),
        page.replace(start, "<main><noscript>Turn scripts on<h1>"),
        page.replace(start, "<main><noscript><div>Turn scripts on</div></noscript><button><div>OK</div></button><h1>"),
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    assert {r["page_id"]: r["main_text"] for r in extract_main_text(rows).collect()} == dict.fromkeys(range(len(pages)), TEXT)


def test_longest_fitting_rule_decides(spark):
    rules = [Rule("com", "/", True), Rule("a.com", "/x/", False), Rule("w.a.com", "/x/", True), Rule("net", "/b", False)]
    want = {
        "http://a.com/x/1": ("a.com/x/", "block"), "http://W.A.com/x/?q": ("w.a.com/x/", "allow"), "http://b.a.com/y": ("com/", "allow"),
        "http://a.com": (None, "allow"), "https://q.net/bc#f": ("net/b", "block"), "q.net/b": (None, "allow"), None: (None, "allow"),
        "http://ba.com/x/": ("com/", "allow"), "": (None, "allow"), "http:///x/": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in want], "url string, rule string")
    many = spark.range(20_000).select(F.concat(F.lit("http://"), "id", F.lit(".a.org/x/"), "id").alias("url"), F.lit("x").alias("rule"))
    found = {r["url"]: (r["rule"], r["verdict"]) for r in filter_urls(pages.union(many), rules).where("url is null or url not like '%.a.org%'").collect()}
    assert found == want
    assert filter_urls(many, rules).where("rule is not null").count() == 0
    assert filter_urls(pages, []).where("verdict = 'allow'").count() == len(want)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_cascade_tells_many_listed_keys(spark):
    keys = spark.range(21_000).select("id", F.concat(F.lit("a.org/"), "id").alias("key"))
    levels = build_cascade(keys.where("id < 1000").select("key"), keys.where("id >= 1000").select("key"))
    assert keys.where(contains(levels, F.col("key")) != (F.col("id") < 1000)).count() == 0


def test_archived_pages_come_back_with_their_revisits(spark):
    same = "<p>" + "é" * 100
    htmls = {5: same, 3: same, 9: same, 1: "short", 2: "short", 4: None, 6: "", 7: "x" * 300_000}
    rows = [(i, (None, "http://A.com/b c?d", "no scheme")[i % 3], h) for i, h in htmls.items()]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["id"]: r["refers_to"] for r in found} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None, 6: None, 7: None}
    for r in found:
        data = (htmls[r["id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert r["payload"] is None if r["refers_to"] else bytes(r["payload"]) == data
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_keep_every_payload_when_ids_repeat(spark):
    long, other = "<p>" + "a" * 100, "<p>" + "b" * 100
    rows = [(1, "http://a/", long), (2, "http://b/", long), (2, "http://b/", other), (None, "http://c/", long)]
    rows += [(7, "http://d/", f"{i} {other}") for i in range(1200)] + [(8, None, "twice")] * 2
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    payloads = [(r["id"], bytes(r["payload"]).decode()) for r in found if r["record_type"] == "response"]
    assert sorted(payloads, key=str) == sorted([(i, h) for i, _, h in rows if (i, h) != (2, long)], key=str)
    assert [(r["id"], r["refers_to"]) for r in found if r["record_type"] == "revisit"] == [(2, 1)]
