"""Wiki jobs on a few hand-written pages with hand-written results. All pages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import re
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from quarry.functions.urls import resolve_reference
from quarry.plans import wiki

# The examples of RFC 3986, section 5.4.
EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s",
    "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
    "../../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/./x": "http://a/b/c/g#s/./x",
    "g#s/../x": "http://a/b/c/g#s/../x", "http:g": "http:g"}

SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, status BIGINT, html STRING"


def page(key, url, body, status=200, day=1):
    return key, url, dt.datetime(2024, 1, day), status, body and f'<div class="td-page-content">{body}</div>'


def test_references_resolve_as_the_standard_says(spark):
    rows = spark.createDataFrame([("http://a/b/c/d;p?q", r, u) for r, u in EXAMPLES.items()]
                                 + [("http://a", "b", "http://a/b"), ("https://h/b/", "/a/", "https://h/a/")], "base STRING, r STRING, want STRING")
    wrong = rows.withColumn("got", resolve_reference(F.col("base"), F.col("r"))).where("got IS NULL OR got != want")
    assert wrong.collect() == []


def test_crawl_plan(spark):
    pages = [
        page(1, "https://w/list/", '<a href=" /ana/ "></a><a href="/ana/#top"></a><a href="../bo/"></a><a href="mailto:x@y"></a>'),
        page(2, "https://w/list/", '<a href="/ana/"></a><a href="#here"></a>', day=2),
        page(3, "https://w/more/", '<a href="/ana/"></a><a href="https://other/Z"></a><a href="/gone/"></a>'),
        page(4, "https://w/bo/", "x"), page(5, "https://w/gone/", None, 503), page(6, "https://w/gone/", None, 404, day=3)]
    got = sorted(map(tuple, wiki.crawl_plan(spark.createDataFrame(pages, SCHEMA)).collect()))
    assert got == [("https://other/Z", 1, 0, None), ("https://w/ana/", 2, 0, None), ("https://w/gone/", 1, 2, 404)]


@pytest.mark.parametrize("landing", ["sf0.01", "odd"])
def test_crawl_plan_of_landed_pages(spark, data_root, landing):
    """Against anchors found by pattern and resolved by Python's own library."""
    source = os.path.join(data_root, landing)
    rows = spark.read.parquet(f"{source}/wiki_pages.parquet").collect()
    good = {r.url for r in rows if r.status == 200 and r.html is not None}
    links = {(urldefrag(urljoin(url[r.page_id], r.href.strip()))[0], url[r.page_id])
             for url in [{r.page_id: r.url for r in rows}] for r in wiki.wiki_index_links(spark, source).collect()}
    want = {}
    for link, _ in links:
        if re.match("https?://", link) and link not in good:
            past = [r for r in rows if r.url == link]
            want[link] = want.get(link, (0,))[0] + 1, len(past), max(past, key=lambda r: (r.fetched_at, r.page_id)).status if past else None
    assert {r.url: tuple(r)[1:] for r in wiki.wiki_crawl_plan(spark, source).collect()} == want


def test_title_cast(spark):
    def who(debut, *titles):
        return f"<p>x</p><p><em>Primeira aparição: {debut}</em></p><h4>A</h4><ul>" + "".join(f"<li>{t}</li>" for t in titles) + "</ul>"

    pages = [page(1, "https://w/ana-b/", who("One", "Two", " One&nbsp;", "Two")), page(2, "https://w/bo/", who("Old", "Old")),
             page(3, "https://w/bo/", who("Two", "", "one"), day=2), page(4, "https://w/cy/", "<p>x</p><p>y</p>")]
    got = {r.title: (r.characters, r.debuts) for r in wiki.title_cast(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert got == {"One": (["Ana B"], ["Ana B"]), "Two": (["Ana B"], ["Bo"]), "one": (["Bo"], [])}


def test_an_end_tag_without_paragraph_makes_an_empty_one(spark):
    """The division ends the first paragraph, so its end tag stands alone and is the second paragraph."""
    pages = [page(1, "u1", "<p>a<div>b</div></p><p><em>k: v</em></p>"), page(2, "u2", "<p>a</p><p><em>k: v</em></p>")]
    parsed = wiki.parsed_pages(spark.createDataFrame(pages, SCHEMA))
    assert sorted((r.url, r["doc"].paragraphs, r["doc"].fields) for r in parsed.collect()) == [("u1", 3, []), ("u2", 2, ["k: v"])]
    assert [tuple(r) for r in wiki.labelled_fields(parsed).collect()] == [(2, "u2", "k", "v")]
