"""Tables that change together, keys that stay, and comparisons that miss nothing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.compare import compare_tables
from quarry.operators.keys import extend_keys
from quarry.operators.publish import Draft, current_edition, editions
from quarry.operators.sinks import overwrite_table
from quarry.plans import weather, weather_gold
from quarry.session import fresh_run_dir
from quarry.sources.tables import read_landed


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def held(spark, edition):
    return {name: sorted(r[0] for r in edition.table(spark, name).collect()) for name in edition.parts}


def test_a_stop_between_two_tables_leaves_all_old_ones(spark, tmp_path):
    root = str(tmp_path)
    assert current_edition(spark, root) is None
    first = Draft(spark, root)
    first.replace("a", numbers(spark, 1))
    first.replace("b", numbers(spark, 1))
    first.publish()
    stopped = Draft(spark, root)
    stopped.replace("a", numbers(spark, 2))
    assert held(spark, current_edition(spark, root)) == {"a": [1], "b": [1]}
    stopped.replace("b", numbers(spark, 2))
    assert held(spark, current_edition(spark, root)) == {"a": [1], "b": [1]}
    assert stopped.publish().version == 2
    assert held(spark, current_edition(spark, root)) == {"a": [2], "b": [2]}
    assert [held(spark, e)["a"] for e in editions(spark, root)] == [[1], [2]]


def test_a_draft_of_an_old_version_is_refused(spark, tmp_path):
    late, quick = Draft(spark, str(tmp_path)), Draft(spark, str(tmp_path))
    for draft in (quick, late):
        draft.replace("a", numbers(spark, 1))
    quick.publish()
    with pytest.raises(RuntimeError):
        late.publish()


def test_added_rows_leave_stored_files_alone(spark, tmp_path):
    root = str(tmp_path)
    draft = Draft(spark, root)
    draft.replace("a", numbers(spark, 1, 2))
    before = draft.publish().parts["a"]
    more = Draft(spark, root)
    more.add("a", numbers(spark, 3))
    assert more.publish().parts["a"][:1] == before
    assert held(spark, current_edition(spark, root)) == {"a": [1, 2, 3]}
    nothing = Draft(spark, root)
    nothing.add("a", numbers(spark, 9).limit(0))
    assert nothing.publish().version == 2


def test_extended_keys_follow_the_greatest(spark):
    known = spark.createDataFrame([(5, "b", None), (9, None, None)], "id long, x string, y string")
    tuples = spark.createDataFrame([("b", None), (None, None), ("a", "z"), (None, "q")], "x string, y string")
    assert sorted(map(tuple, extend_keys(known, tuples, ["x", "y"]).collect())) == [(10, None, "q"), (11, "a", "z")]
    assert extend_keys(known, tuples.limit(0), ["x", "y"]).count() == 0


def test_documents_added_again_change_nothing(spark, data_root, tmp_path):
    docs = read_landed(spark, os.path.join(data_root, "sf0.001"), "forecast_docs", weather.DOC_SCHEMA)
    early = docs.where(F.col("doc_id") % 3 == 0)
    first = weather_gold.publish_star(spark, str(tmp_path), early)
    assert weather_gold.extend_star(spark, str(tmp_path), early) == first
    second = weather_gold.extend_star(spark, str(tmp_path), docs)
    assert second.version == 2 and weather_gold.extend_star(spark, str(tmp_path), docs) == second
    for table, key in ((weather_gold.PLACE, "id"), (weather_gold.MOON, "id_moon")):
        old, new = first.table(spark, table), second.table(spark, table)
        assert old.subtract(new).count() == 0
        assert new.select(key).distinct().count() == new.count() == new.agg(F.max(key)).first()[0]


def test_comparison_finds_a_missing_copy_and_moved_nulls(spark):
    schema = "a string, b string, c double"
    rows = [("x", None, 0.0), ("x", None, 0.0), (None, "x", 1.0), (None, None, None)]
    first = spark.createDataFrame(rows, schema)
    assert tuple(compare_tables(first, first.repartition(3)).first()) == (4, 4, 0, 0)
    assert tuple(compare_tables(first, spark.createDataFrame(rows[1:], schema)).first()) == (4, 3, 1, 0)
    moved = spark.createDataFrame([("x", None, -0.0), *rows[:1], ("x", None, 1.0), rows[3]], schema)
    assert tuple(compare_tables(first, moved).first()) == (4, 4, 1, 1)
    assert tuple(compare_tables(first.limit(0), first.limit(0)).first()) == (0, 0, 0, 0)
    with pytest.raises(ValueError):
        compare_tables(first, first.drop("c"))


def test_a_rebuilt_table_keeps_its_name_throughout(spark, tmp_path, monkeypatch):
    name = "silver_naming.numbers"
    overwrite_table(numbers(spark, 1), str(tmp_path), name)
    monkeypatch.setattr("quarry.operators.sinks.rebuild_layer", None)  # dropping the name would fail
    overwrite_table(numbers(spark, 2), str(tmp_path), name)
    assert [r[0] for r in spark.table(name).collect()] == [2]
    monkeypatch.undo()
    overwrite_table(numbers(spark, 3).withColumn("w", F.lit(1)), str(tmp_path), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(3, 1)]


def test_rebuild_deals_silver_into_as_many_files_as_the_session_has_parts(spark, monkeypatch):
    run = fresh_run_dir(spark, "rebuild-files")
    document = {"doc_id": 1, "location": {"name": "Ulm"}, "forecast": {"forecastday": [
        {"date": "2024-05-01", "hour": [{"time_epoch": i, "temp_c": i / 2} for i in range(200)]}]}}
    spark.createDataFrame([(json.dumps(document),)], "d STRING").select(F.from_json("d", weather.DOC_SCHEMA).alias("d")) \
        .select("d.*").write.parquet(f"{run}/forecast_docs.parquet")
    monkeypatch.setattr(weather_gold, "fresh_run_dir", lambda *_: run)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        report = weather_gold.weather_star_rebuild_stable(spark, run).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [(r["only_first"], r["only_second"]) for r in report] == [(0, 0)] * 3
    assert len(spark.read.parquet(f"{run}/silver-2").inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))
