"""Edge cases of the reusable operators and column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import instant, local_date, utc_minute, utc_wallclock
from quarry.functions.payloads import payload_length
from quarry.functions.text import slug_to_title, split_key_value, url_last_segment
from quarry.operators.dedupe import dedupe_rows, latest_per_key
from quarry.operators.keys import surrogate_keys
from quarry.operators.lookup import lookup_key
from quarry.operators.merge import current_rows, merge_batch
from quarry.operators.nested import dedupe_column_names, explode_outer_chain, explode_records
from quarry.operators.sinks import land_as_format
from quarry.session import fresh_run_dir


def test_explode_drops_empty_and_null_but_outer_keeps_them(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, [{"a": 1}])], "id INT, xs ARRAY<STRUCT<a: INT>>")
    assert sorted(r.id for r in explode_records(df, "xs", ["id"]).collect()) == [3]
    outer = explode_outer_chain(df, [("xs", "x")])
    assert sorted(r.id for r in outer.collect()) == [1, 2, 3]


def test_lookup_null_never_matches_unless_null_safe(spark):
    fact = spark.createDataFrame([("a", None), ("b", "x")], "k1 STRING, k2 STRING")
    dim = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "id BIGINT, d1 STRING, d2 STRING")
    plain = {r.k1: r.id for r in lookup_key(fact, dim, {"k1": "d1", "k2": "d2"}, "id").collect()}
    safe = {r.k1: r.id for r in lookup_key(fact, dim, {"k1": "d1", "k2": "d2"}, "id", null_safe=True).collect()}
    assert plain == {"a": None, "b": 2} and safe == {"a": 1, "b": 2}


def test_partial_key_lookup_multiplies_rows(spark):
    fact = spark.createDataFrame([("p", "r1")], "phase STRING, rise STRING")
    dim = spark.createDataFrame([(1, 10, "p", "r1"), (2, 20, "p", "r1")], "id BIGINT, ill INT, phase STRING, rise STRING")
    assert lookup_key(fact, dim, {"phase": "phase", "rise": "rise"}, "id").count() == 2


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    rows = [(None, "b"), ("a", None), ("a", "b"), ("b", "a"), (None, None), ("c", "c")] * 1
    df = spark.createDataFrame(rows, "x STRING, y STRING")
    one = {(r.x, r.y): r.id for r in surrogate_keys(df.repartition(1), ["x", "y"]).collect()}
    seven = {(r.x, r.y): r.id for r in surrogate_keys(df.repartition(7), ["x", "y"]).collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(1, 7))
    assert one[(None, None)] == 1 and one[(None, "b")] == 2 and one[("c", "c")] == 6


def test_duplicate_names_get_numbered_suffixes(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a INT, b INT, c INT").toDF("uv", "uv", "UV")
    assert dedupe_column_names(df).columns == ["uv", "uv_duplicated", "UV_duplicated_2"]


def test_latest_per_key_tie_break_and_old_keys_stay(spark):
    df = spark.createDataFrame([("n1", "2024-01-01 00:00:00", "u1"), ("n1", "2024-02-01 00:00:00", "u2"),
                                ("n1", "2024-02-01 00:00:00", "u3"), ("n2", "2024-01-01 00:00:00", "u9")],
                               "name STRING, t STRING, url STRING")
    got = {r.name: r.url for r in latest_per_key(df, ["name"], ["t", "url"]).collect()}
    assert got == {"n1": "u3", "n2": "u9"}


def test_text_functions(spark):
    df = spark.createDataFrame([("https://example.com/x/o'neil-jr/",), ("abc2def",), ("/a/b?q=1/",)], "u STRING")
    rows = df.select(url_last_segment(F.col("u")).alias("s"), slug_to_title(url_last_segment(F.col("u"))).alias("t")).collect()
    assert [(r.s, r.t) for r in rows] == [("o'neil-jr", "O'Neil Jr"), ("abc2def", "Abc2Def"), ("b?q=1", "B?Q=1")]


def test_split_key_value_rules(spark):
    df = spark.createDataFrame([(["a: 1:2", "b: x", "plain", "b: y", "  c  :  z "],)], "t ARRAY<STRING>")
    kv = df.select(split_key_value(F.col("t")).alias("kv")).first().kv
    assert [(e.key, e.value) for e in kv] == [("a", "1"), ("b", "y"), ("c", "z")]


def test_split_key_value_can_keep_the_rest(spark):
    df = spark.createDataFrame([(["a: 1:2: 3 ", "b:"],)], "t ARRAY<STRING>")
    kv = df.select(split_key_value(F.col("t"), keep_rest=True).alias("kv")).first().kv
    assert [(e.key, e.value) for e in kv] == [("a", "1:2: 3"), ("b", "")]


def test_local_date_uses_own_offset(spark):
    df = spark.createDataFrame([("2024-02-29T23:30:00-03:00",), ("2024-03-01T01:00:00Z",), ("junk",), (None,)], "s STRING")
    assert [r.d for r in df.select(local_date(F.col("s")).alias("d")).collect()] == \
        [dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, None]


def test_instants_become_utc_wall_clock_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2024-04-29T11:00:11.362+02:00",)], "s STRING")
        row = df.select(utc_wallclock(instant(F.col("s"))).alias("w"), utc_minute(instant(F.col("s"))).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.w == dt.datetime(2024, 4, 29, 9, 0, 11, 362000) and row.m == dt.datetime(2024, 4, 29, 9, 0)


def test_payload_length(spark):
    df = spark.createDataFrame([("[1,2,3]",), ('{"a":1,"b":2}',), ("[]",), ("oops",), (None,)], "b STRING")
    assert [r.n for r in df.select(payload_length(F.col("b")).alias("n")).collect()] == [3, 2, 0, None, None]


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError):
        land_as_format(spark.range(1), fresh_run_dir(spark, "fmt"), "xyz")


def test_period_rerun_replaces_only_its_requests(spark):
    path = fresh_run_dir(spark, "period") + "/log"
    first = spark.createDataFrame([("d", "u1", "2024-01", 1), ("d", "u2", "2024-01", 2), ("d", "u1", "2023-12", 0)],
                                  "dimension STRING, url STRING, m STRING, v INT")
    merge_batch(path, first, 0)
    rerun = spark.createDataFrame([("d", "u1", "2024-01", 10)], "dimension STRING, url STRING, m STRING, v INT")
    merge_batch(path, rerun, 1)
    out = current_rows(spark, path, ["dimension", "url", "m"])
    assert sorted((r.url, r.m, r.v) for r in out.collect()) == \
        [("u1", "2023-12", 0), ("u1", "2024-01", 10), ("u2", "2024-01", 2)]


def test_dedupe_rows_shuffles_before_it_compares(spark):
    rows = spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (1, "a", 0.5), (1, "a", 0.5)], "a INT, b STRING, c DOUBLE")
    once = dedupe_rows(rows)
    assert once.count() == 2
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]
