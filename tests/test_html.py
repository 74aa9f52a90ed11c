"""HTML extraction rules on small hand-written pages (made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.html import page_parts, parse_page
from quarry.plans import wiki

DETAIL = """<html><head><script>var cfg={"a":"</p>"};</script></head><body>
<div class="td-header"><p>x</p><p><em>Wrong: 1</em></p></div>
<div class="main td-page-content extra"><p>intro <b>bold</p>
<p><em>Nome completo:  Ana  </em><em>Idade: 30: anos</em><em>plain</em><em>Idade: 31</em>
<em>Status:&amp; ok</em></p>
<h4>Aparições</h4><ul><li> A </li><li>B <i>c</i></li></ul>
<a href="/rel/?q=1&amp;r=2">r</a><a name="x">no href</a><a href="/rel/?q=1&amp;r=2">again</a>
</div></body></html>"""

WRAPPED = """<div class="td-page-content"><p>a</p><p><em>k: v</em></p>
<h4><b>T</b></h4><ul><li>x</li></ul></div>"""

NO_HEADING = """<div class="td-page-content"><p>a</p><p><em>k: v</em></p><ul><li>x</li></ul></div>"""


def test_container_paragraphs_and_fields():
    parts = parse_page(DETAIL)
    assert parts["has_container"] and parts["paragraphs"] == 2
    assert parts["fields"] == ["Nome completo:  Ana  ", "Idade: 30: anos", "plain", "Idade: 31", "Status:& ok"]


def test_appearances_are_untrimmed_text_in_order():
    assert parse_page(DETAIL)["appearances"] == [" A ", "B c"]


def test_links_decoded_repeats_kept_hrefless_skipped():
    assert parse_page(DETAIL)["links"] == ["/rel/?q=1&r=2", "/rel/?q=1&r=2"]


def test_wrapped_heading_gives_empty_list_and_missing_heading_gives_null():
    assert parse_page(WRAPPED)["appearances"] == []
    parts = parse_page(NO_HEADING)
    assert parts["appearances"] is None and not parts["has_heading"]


def test_no_container():
    assert not parse_page("<div class='other'><p>a</p></div>")["has_container"]
    assert not parse_page(None)["has_container"]


def test_labelled_fields_split_rules(spark):
    pages = spark.createDataFrame([(1, "u1", None, 200, DETAIL)],
                                  "page_id BIGINT, url STRING, fetched_at TIMESTAMP, status BIGINT, html STRING")
    rows = {(r.label, r.value) for r in wiki.labelled_fields(wiki.parsed_pages(pages)).collect()}
    assert rows == {("Nome completo", "Ana"), ("Idade", "31"), ("Status", "& ok")}


def test_extraction_errors_first_reason(spark):
    pages = spark.createDataFrame(
        [(1, "a", 404, None), (2, "b", 200, "<p>x</p>"), (3, "c", 200, '<div class="td-page-content"><p>x</p></div>'),
         (4, "d", 200, NO_HEADING), (5, "e", 200, DETAIL)],
        "page_id BIGINT, url STRING, status BIGINT, html STRING")
    got = {r.page_id: r.reason for r in wiki.extraction_errors(pages).collect()}
    assert got == {1: "status", 2: "no_container", 3: "no_second_paragraph", 4: "no_heading"}


def test_udf_matches_python_parse(spark):
    df = spark.createDataFrame([(DETAIL,), (WRAPPED,), (None,)], "html STRING")
    got = [r.p.asDict(recursive=True) for r in df.select(page_parts(F.col("html")).alias("p")).collect()]
    assert got == [parse_page(DETAIL), parse_page(WRAPPED), parse_page(None)]


def test_deeply_nested_unclosed_tags_do_not_break_the_parse():
    # Made-up malformed page: thousands of unclosed inline tags inside the second paragraph.
    html = ('<div class="td-page-content"><p>a</p><p>' + "<b>" * 5000 + "<em>Deep: yes</em></p>"
            "<h4>T</h4><ul><li>x</li></ul></div>")
    parts = parse_page(html)
    assert parts["fields"] == ["Deep: yes"] and parts["appearances"] == ["x"]
