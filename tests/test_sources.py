"""Scans and table operations: JSON layouts, catalog tables, replacement, one-file writes."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from quarry.operators.sinks import (describe_columns, land_as_format, overwrite_table,
                                    read_landed_format, rebuild_layer)
from quarry.plans import weather
from quarry.session import fresh_run_dir
from quarry.sources.tables import (read_landed, scan_json_arrays, scan_json_multiline, scan_json_objects, scan_table,
                                   sql_over_view)


def _write(path: str, name: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_object_batches_with_different_fields_union_by_name(spark):
    d = local(fresh_run_dir(spark, "objects"))
    _write(d, "a.json", json.dumps({"id": 1, "name": "x"}) + "\n")
    _write(d, "b.json", json.dumps({"id": 2, "extra": True}) + "\n")
    rows = sorted(tuple(r) for r in scan_json_objects(spark, d).select("id", "name", "extra").collect())
    assert rows == [(1, "x", None), (2, None, True)]


def test_array_files_give_one_row_per_element_and_empty_arrays_none(spark):
    d = local(fresh_run_dir(spark, "arrays"))
    _write(d, "p1.json", json.dumps([{"k": 1}, {"k": 2}]) + "\n")
    _write(d, "p2.json", "[]\n")
    assert sorted(r.k for r in scan_json_arrays(spark, d, "k BIGINT").collect()) == [1, 2]


def test_indented_documents_need_the_multiline_reader(spark):
    d = local(fresh_run_dir(spark, "indented"))
    _write(d, "doc1.json", json.dumps({"location": {"name": "A"}, "n": 1}, indent=4))
    _write(d, "doc2.json", json.dumps([{"location": {"name": "B"}, "n": 2}, {"location": {"name": "C"}, "n": 3}],
                                      indent=4))
    got = sorted((r.name, r.n) for r in scan_json_multiline(spark, d, "location STRUCT<name: STRING>, n BIGINT")
                 .select("location.name", "n").collect())
    assert got == [("A", 1), ("B", 2), ("C", 3)]


def test_sql_over_a_named_scan(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, v STRING")
    assert sql_over_view(df, "landed_view", "SELECT v FROM landed_view WHERE id = 2").first().v == "b"


def test_replacing_a_table_replaces_its_schema_and_rereads_by_name(spark):
    path = fresh_run_dir(spark, "replace")
    overwrite_table(spark.createDataFrame([(1, "a")], "id INT, v STRING"), path, "test_layer.replaced")
    overwrite_table(spark.createDataFrame([(2.5,)], "w DOUBLE"), path, "test_layer.replaced")
    table = scan_table(spark, "test_layer.replaced")
    assert table.columns == ["w"] and [r.w for r in table.collect()] == [2.5]
    assert [tuple(r) for r in describe_columns(table).collect()] == [(1, "w", "double")]


def test_rebuild_drops_and_namespaces_survive_two_builds(spark):
    path = fresh_run_dir(spark, "rebuild")
    for _ in range(2):
        rebuild_layer(spark, ["test_gold.t"])
        overwrite_table(spark.range(3), path, "test_gold.t")
    assert scan_table(spark, "test_gold.t").count() == 3


def test_a_small_table_can_be_written_as_one_file(spark):
    table = overwrite_table(spark.range(0, 1000, 1, 8), fresh_run_dir(spark, "one-file"), files=1)
    assert len(table.inputFiles()) == 1 and table.count() == 1000


def test_an_earlier_result_stays_readable_after_a_rebuild(spark, sf001):
    place = weather.weather_dim_place(spark, sf001)
    expected = weather.place_dimension(read_landed(spark, sf001, "forecast_docs", weather.DOC_SCHEMA)).collect()
    weather.weather_fact_history(spark, sf001)
    weather.weather_dim_place(spark, sf001)
    assert sorted(place.collect()) == sorted(expected)


def test_format_round_trip_both_formats(spark):
    df = spark.createDataFrame([(1, "a", None)], "id BIGINT, v STRING, d DATE")
    for fmt in ("json", "parquet"):
        path = fresh_run_dir(spark, fmt)
        land_as_format(df, path, fmt)
        assert [tuple(r) for r in read_landed_format(spark, path, fmt, "id BIGINT, v STRING, d DATE").collect()] \
            == [(1, "a", None)]
