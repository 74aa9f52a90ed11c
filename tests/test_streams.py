"""Streams over landings split into several files: late data, restarts, exact final tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from quarry.plans import race, weather
from quarry.session import fresh_run_dir
from quarry.streaming import pipelines as streams
from quarry.streaming.upsert import landed_stream
from tests.oracle import assert_same, duck


def land_in_order(spark, parts, name):
    """Append each part as its own files, in order, so a stream meets them in that order."""
    out = fresh_run_dir(spark, "ordered")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    return out


def test_load_log_monitor_resumes_after_a_stop(spark, sf01):
    logs = spark.read.parquet(os.path.join(sf01, "load_logs.parquet"))
    parts = [logs.where(F.pmod(F.xxhash64("url", "created"), F.lit(3)) == i) for i in range(3)]
    src = land_in_order(spark, parts[:2], "load_logs")
    run = fresh_run_dir(spark, "monitor")
    stream = landed_stream(spark, src, "load_logs", max_files_per_trigger=1)
    streams.load_log_monitor_stream(stream, f"{run}/per_url", f"{run}/pub", f"{run}/ck")
    parts[2].coalesce(1).write.mode("append").parquet(f"{src}/load_logs.parquet")
    streams.load_log_monitor_stream(stream, f"{run}/per_url", f"{run}/pub", f"{run}/ck")
    got = streams.load_log_counts(spark, f"{run}/pub")
    assert_same(got, duck(sf01), streams.LOAD_LOG_MONITOR_SQL)


def test_weather_stream_splits_silver_and_quarantine_across_restarts(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "forecast_docs.parquet"))
    parts = [docs.where(F.col("doc_id") % 3 == i) for i in range(3)]
    src = land_in_order(spark, parts[:1], "forecast_docs")
    run = fresh_run_dir(spark, "weather")
    stream = landed_stream(spark, src, "forecast_docs", weather.DOC_SCHEMA, max_files_per_trigger=1)
    streams.weather_silver_stream(stream, f"{run}/silver", f"{run}/q", f"{run}/ck")
    for part in parts[1:]:
        part.coalesce(1).write.mode("append").parquet(f"{src}/forecast_docs.parquet")
    streams.weather_silver_stream(stream, f"{run}/silver", f"{run}/q", f"{run}/ck")
    con = duck(sf01)
    assert_same(spark.read.parquet(f"{run}/silver"), con, weather.FLAT_HISTORY_SQL)
    assert_same(spark.read.parquet(f"{run}/q"), con, weather.ERROR_DOCUMENTS_SQL)


def test_minute_stats_take_late_copies_and_rows(spark, sf01):
    tel = spark.read.parquet(os.path.join(sf01, "car_telemetry.parquet"))
    late = F.col("date") > F.lit("2024-07-01")
    # Later samples first; earlier samples and copies arrive afterwards.
    src = land_in_order(spark, [tel.where(late), tel.where(~late), tel.limit(500)], "car_telemetry")
    run = fresh_run_dir(spark, "minutes")
    streams.minute_stats_stream(landed_stream(spark, src, "car_telemetry", max_files_per_trigger=1),
                                f"{run}/t", f"{run}/ck")
    got = streams.minute_stats(spark, f"{run}/t")
    assert_same(got, duck(sf01), streams.MINUTE_STATS_SQL)


def test_dedup_stream_appends_each_row_once(spark, sf01):
    tel = spark.read.parquet(os.path.join(sf01, "car_telemetry.parquet"))
    src = land_in_order(spark, [tel.where(F.col("n_gear") < 4), tel, tel.where(F.col("n_gear") >= 4)],
                        "car_telemetry")
    run = fresh_run_dir(spark, "dedup")
    streams.telemetry_dedup_stream(landed_stream(spark, src, "car_telemetry", max_files_per_trigger=1),
                                   f"{run}/s", f"{run}/ck")
    assert_same(spark.read.parquet(f"{run}/s"), duck(sf01), race.TELEMETRY_SILVER_SQL)


def test_continuous_run_picks_up_new_files(spark, sf001):
    from quarry.streaming.upsert import run_continuously

    tel = spark.read.parquet(os.path.join(sf001, "car_telemetry.parquet"))
    src = land_in_order(spark, [tel.where(F.col("n_gear") < 4)], "car_telemetry")
    run = fresh_run_dir(spark, "continuous")
    stream = landed_stream(spark, src, "car_telemetry").dropDuplicates()
    query = run_continuously(stream.writeStream.format("parquet").option("path", f"{run}/s"), f"{run}/ck",
                             "1 second")
    try:
        query.processAllAvailable()
        tel.where(F.col("n_gear") >= 4).coalesce(1).write.mode("append").parquet(f"{src}/car_telemetry.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{run}/s").count() == tel.dropDuplicates().count()


def test_minute_stats_keep_one_state_entry_per_minute_on_disk(spark):
    samples = [(f"2024-05-01T10:00:{i % 30:02d}+00:00", 1, 1, 44, 5, 9000, 200 + i % 30, 100, i % 2, None) for i in range(60)]
    out = fresh_run_dir(spark, "minute-state")
    spark.createDataFrame(samples, "date STRING, session_key BIGINT, meeting_key BIGINT, driver_number BIGINT, n_gear BIGINT, "
                          "rpm BIGINT, speed BIGINT, throttle BIGINT, brake BIGINT, drs BIGINT") \
        .write.parquet(f"{out}/car_telemetry.parquet")
    streams.minute_stats_stream(landed_stream(spark, out, "car_telemetry"), f"{out}/stats", f"{out}/ck")
    row = streams.minute_stats(spark, f"{out}/stats").first()
    assert (row["samples"], row["max_speed"], row["brake_share"]) == (30, 229, 0.5)
    state = Path(f"{out}/ck/state".removeprefix("file:"))
    assert [p.name for p in state.iterdir() if p.name.isdigit()] == ["0"]
    assert list(state.glob("0/*/*.zip"))
