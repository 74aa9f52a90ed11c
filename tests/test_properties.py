"""Property tests (Hypothesis): invariants that hold for any input."""

from __future__ import annotations

import os
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import slug_to_title, split_key_value
from quarry.operators.dedupe import dedupe_rows
from quarry.operators.keys import surrogate_keys
from quarry.plans import weather

SPARK_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
small_text = st.one_of(st.none(), st.text(alphabet="ab- :", max_size=4))
rows = st.lists(st.tuples(small_text, small_text), max_size=30)


@SPARK_SETTINGS
@given(data=rows)
def test_dedupe_is_idempotent(spark, data):
    df = spark.createDataFrame(data, "a STRING, b STRING")
    once = dedupe_rows(df)
    assert sorted(map(tuple, dedupe_rows(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    assert once.count() == len(set(data))


@SPARK_SETTINGS
@given(data=rows, parts=st.integers(min_value=1, max_value=9))
def test_keys_do_not_depend_on_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "a STRING, b STRING").distinct()
    one = {(r.a, r.b): r.id for r in surrogate_keys(df.repartition(1), ["a", "b"]).collect()}
    many = {(r.a, r.b): r.id for r in surrogate_keys(df.repartition(parts), ["a", "b"]).collect()}
    assert one == many and sorted(one.values()) == list(range(1, len(one) + 1))
    ordered = sorted(one, key=lambda t: tuple((x is not None, x.encode() if x else b"") for x in t))
    assert [one[t] for t in ordered] == list(range(1, len(one) + 1))


def _title(text: str) -> str:
    out = []
    for run in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", text.replace("-", " ")):
        out.append(run[:1].upper() + run[1:].lower() if unicodedata.category(run[0]).startswith("L") else run)
    return "".join(out)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(st.text(alphabet="abcXYZ-' 2éÇ", max_size=12), min_size=1, max_size=40))
def test_titles_capitalise_letter_runs(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.x for r in df.select(slug_to_title(F.col("t")).alias("x")).collect()]
    assert got == [_title(t) for t in texts]


def _fields(texts):
    out = {}
    for t in texts:
        if ":" in t:
            parts = t.split(":")
            key = parts[0].strip(" ")
            out.pop(key, None)
            out[key] = parts[1].strip(" ")
    return list(out.items())


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(pages=st.lists(st.lists(st.text(alphabet="ab: \t", max_size=8), max_size=6), min_size=1, max_size=20))
def test_label_split_matches_plain_rules(spark, pages):
    df = spark.createDataFrame([(p,) for p in pages], "t ARRAY<STRING>")
    got = [[(e.key, e.value) for e in r.kv] for r in df.select(split_key_value(F.col("t")).alias("kv")).collect()]
    assert got == [_fields(p) for p in pages]


def test_fact_joined_back_restores_distinct_silver(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fact = weather.weather_fact_history(spark, folder)
    place = weather.weather_dim_place(spark, folder)
    moon = weather.weather_dim_moon(spark, folder)
    silver = weather.weather_history_silver(spark, folder)
    back = fact.where(F.col("id_country_region").isNotNull() & F.col("id_moon").isNotNull()) \
        .join(place.withColumnRenamed("id", "id_country_region"), "id_country_region") \
        .join(moon, "id_moon") \
        .select(*[F.col(c) for c in silver.columns if c not in weather.PLACE_ATTRS],
                F.col("country"), F.col("city_name").alias("name"), F.col("region"), F.col("macro_region").alias("tz_id"))
    keyed = silver.join(place, (silver["country"] == place["country"]) & (silver["name"] == place["city_name"])
                        & (silver["region"] == place["region"]) & (silver["tz_id"] == place["macro_region"]),
                        "left_semi")
    keyed = keyed.join(moon, [silver[c] == moon[c] for c in weather.MOON_ATTRS], "left_semi").distinct()
    assert back.select(*silver.columns).exceptAll(keyed).count() == 0
    assert keyed.exceptAll(back.select(*silver.columns)).count() == 0
