"""Retries, paging waves and restartable streams, with stub fetchers (no network)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quarry.operators.merge import current_rows, merge_batch
from quarry.plans.creatures import latest_entities
from quarry.session import fresh_run_dir
from quarry.streaming.pipelines import creature_latest_stream, stored_entities, telemetry_dedup_stream
from quarry.streaming.upsert import landed_stream


def table_fetcher(spark, answers):
    """Stub service: answers[(url, attempt)] = (status, body); unknown URLs give 404."""
    rows = [(u, a, s, b) for (u, a), (s, b) in answers.items()]
    recorded = spark.createDataFrame(rows, "u STRING, a INT, s INT, b STRING")

    def run(requests):
        j = requests.join(recorded, (requests["url"] == recorded["u"]) & (requests["attempt"] == recorded["a"]), "left")
        return j.select(*requests.columns, F.coalesce("s", F.lit(404)).alias("status"),
                        F.col("b").alias("body"), F.lit(None).cast("string").alias("error"))
    return run


def _list_service(pages: int, limit: int = 10, fail_offset=None):
    answers = {}
    for i in range(pages):
        nxt = None if i == pages - 1 else f"b?offset={(i + 1) * limit}&limit={limit}"
        status = 500 if fail_offset == i * limit else 200
        answers[(f"b?offset={i * limit}&limit={limit}", 1)] = (status, json.dumps({"next": nxt, "results": [i]}))
    return answers


def _split_landing(spark, folder, name, parts):
    """Write a landed table as several files so a stream reads it in several batches."""
    out = fresh_run_dir(spark, "split")
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(parts).write.parquet(f"{out}/{name}.parquet")
    return out


def test_telemetry_dedup_survives_restart(spark, sf001):
    src = _split_landing(spark, sf001, "car_telemetry", 4)
    run = fresh_run_dir(spark, "restart")
    stream = landed_stream(spark, src, "car_telemetry", max_files_per_trigger=1)
    # Two passes over one checkpoint: the second resumes after the committed batches.
    telemetry_dedup_stream(stream, f"{run}/silver", f"{run}/ck")
    telemetry_dedup_stream(stream, f"{run}/silver", f"{run}/ck")
    got = spark.read.parquet(f"{run}/silver")
    want = spark.read.parquet(f"{sf001}/car_telemetry.parquet").dropDuplicates()
    assert got.count() == want.count() == got.dropDuplicates().count()


def test_entity_upsert_is_idempotent_and_order_free(spark, sf01):
    src = _split_landing(spark, sf01, "creature_pages", 3)
    run = fresh_run_dir(spark, "entities")
    stream = landed_stream(spark, src, "creature_pages", max_files_per_trigger=1)
    creature_latest_stream(stream, f"{run}/t", f"{run}/ck")
    creature_latest_stream(stream, f"{run}/t", f"{run}/ck2")  # replaying every batch changes nothing
    got = sorted(tuple(r) for r in stored_entities(spark, f"{run}/t").collect())
    want = sorted(tuple(r) for r in latest_entities(spark.read.parquet(f"{sf01}/creature_pages.parquet")).collect())
    assert got == want


def test_period_rows_null_keys_match(spark):
    path = fresh_run_dir(spark, "nullkeys") + "/t"
    df = spark.createDataFrame([(None, "m", 1)], "k STRING, p STRING, v INT")
    merge_batch(path, df, 0)
    merge_batch(path, df.withColumn("v", F.lit(2)), 1)
    out = current_rows(spark, path, ["k", "p"])
    assert [r.v for r in out.collect()] == [2]
