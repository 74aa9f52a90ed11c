"""Unusual but valid input keeps all its rows. The values are made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.dates import instant, local_date
from quarry.functions.payloads import json_items
from quarry.session import lake_root


def test_every_array_element_gives_an_item(spark):
    body = '[{"id": 1}, "text", {"id": 3}]'
    rows = spark.createDataFrame([(body,)], "body string").select(F.explode(json_items(F.col("body"), "id BIGINT")).alias("i"))
    assert [r[0] for r in rows.select("i.id").collect()] == [1, None, 3]


def test_a_time_alone_is_no_date(spark):
    rows = spark.createDataFrame([("12:30",), ("2024-05-01T12:30:00+00:00",)], "t string")
    got = rows.select(instant(F.col("t")).isNull(), local_date(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, None), (False, dt.date(2024, 5, 1))]


def test_storage_addresses_do_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = lake_root(spark, "s3a://bucket/landing")
    monkeypatch.chdir(tmp_path)
    assert lake_root(spark, "s3a://bucket/landing") == before
