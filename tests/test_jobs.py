"""Jobs without an SQL statement: round trips, brute-force walks and table properties."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from quarry.functions.html import parse_page
from quarry.plans import race, weather, wiki
from tests.oracle import duck


def test_silver_columns_list_the_flat_table(spark, sf01):
    cols = [tuple(r) for r in weather.weather_silver_columns(spark, sf01).orderBy("position").collect()]
    described = duck(sf01).execute(f"DESCRIBE {weather.FLAT_HISTORY_SQL}").fetchall()
    kinds = {"VARCHAR": "string", "BIGINT": "bigint", "DOUBLE": "double"}
    assert cols == [(i + 1, name, kinds[t]) for i, (name, t, *_) in enumerate(described)]
    assert len(cols) == 37 and [c[1] for c in cols].count("uv_duplicated") == 1


def test_gold_fact_rebuild_gives_same_table(spark, sf01):
    first = weather.weather_fact_history(spark, sf01).collect()
    second = weather.weather_fact_history(spark, sf01).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


def test_preview_rows_are_distinct_silver_rows(spark, sf01):
    preview = race.race_telemetry_preview(spark, sf01, n=25)
    rows = preview.collect()
    silver = race.telemetry_silver(spark.read.parquet(os.path.join(sf01, "car_telemetry.parquet")))
    assert len(rows) == 25 == len(set(rows))
    assert preview.exceptAll(silver).count() == 0


def test_promotion_counts(spark, sf01):
    got = {r.table_name: (r.rows_read, r.rows_written) for r in race.race_promote_silver(spark, sf01).collect()}
    con = duck(sf01)
    for name in race.RAW_DATASETS:
        n = con.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        d = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        assert got[name] == (n, d)


def test_load_log_json_round_trips_with_nulls(spark, sf01):
    lines = race.race_load_log_json(spark, sf01).collect()
    typed = {(r.dimension, r.url, r.landed_month): r for r in race.race_load_log_typed(spark, sf01).collect()}
    assert len(lines) == len(typed)
    for ln in lines:
        obj = json.loads(ln.line)
        assert list(obj) == ["project", "dimension", "url", "path", "created", "total_rows"]
        t = typed[(ln.dimension, ln.url, ln.landed_month)]
        assert obj["total_rows"] == t.total_rows and obj["path"] == t.path
        assert obj["created"] == (t.created.strftime("%Y-%m-%d %H:%M:%S") if t.created else None)
        assert "\\/" not in ln.line


def _split_fields(texts):
    fields = {}
    for t in texts or []:
        if ":" not in t:
            continue
        parts = t.split(":")
        fields.pop(parts[0].strip(" "), None)
        fields[parts[0].strip(" ")] = parts[1].strip(" ")
    return fields


def test_wiki_jobs_match_a_plain_python_walk(spark, sf01):
    pages = spark.read.parquet(os.path.join(sf01, "wiki_pages.parquet")).collect()
    ok = [p for p in pages if p.status == 200 and p.html is not None]
    parts = {p.page_id: parse_page(p.html) for p in ok}
    want_links = sorted((pid, i, h) for pid, d in parts.items() for i, h in enumerate(d["links"] or []))
    got_links = sorted(tuple(r) for r in wiki.wiki_index_links(spark, sf01).collect())
    assert got_links == want_links
    url = {p.page_id: p.url for p in pages}
    want_fields = sorted((pid, url[pid], k, v) for pid, d in parts.items() for k, v in _split_fields(d["fields"]).items())
    assert sorted(tuple(r) for r in wiki.wiki_labelled_fields(spark, sf01).collect()) == want_fields
    want_app = sorted((pid, i, a) for pid, d in parts.items() for i, a in enumerate(d["appearances"] or []))
    assert sorted(tuple(r) for r in wiki.wiki_appearances(spark, sf01).collect()) == want_app
    core = {r.page_id: r for r in wiki.wiki_character_core(spark, sf01).collect()}
    assert set(core) == {pid for pid, d in parts.items() if d["paragraphs"] >= 2}
    for pid, r in core.items():
        f = _split_fields(parts[pid]["fields"])
        assert (r.full_name, r.age, r.status, r.first_appearance) == \
            (f.get("Nome completo"), f.get("Idade"), f.get("Status"), f.get("Primeira aparição"))
        assert r.appearances == parts[pid]["appearances"]


def test_link_details_use_newest_fetch(spark, sf01):
    pages = spark.read.parquet(os.path.join(sf01, "wiki_pages.parquet")).collect()
    newest = {}
    for p in pages:
        if p.url not in newest or (p.fetched_at, p.page_id) > (newest[p.url].fetched_at, newest[p.url].page_id):
            newest[p.url] = p
    for r in wiki.wiki_link_details(spark, sf01).collect():
        page = newest.get(r.link)
        assert r.status == (page.status if page else None)
        if page is None or page.status != 200:
            assert r.labels is None and r.appearances is None
        else:
            d = parse_page(page.html)
            assert r.labels == len(_split_fields(d["fields"]))
            assert r.appearances == len(d["appearances"] or [])


def test_label_filled_is_the_label_rows(spark, sf01):
    fields = wiki.wiki_labelled_fields(spark, sf01)
    want = fields.where((F.col("label") == wiki.DEFAULT_LABEL) & F.col("value").isNotNull()) \
        .select("page_id", "url", "value")
    assert sorted(wiki.wiki_label_filled(spark, sf01).collect()) == sorted(want.collect())
