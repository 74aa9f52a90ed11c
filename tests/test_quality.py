"""Approximate jobs stay within their allowed error; the gear model beats the majority class."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import creatures, race
from tests.oracle import duck


def test_distinct_names_within_five_percent(spark, sf01):
    got = {r.month: r.distinct_names for r in creatures.creature_distinct_names_approx(spark, sf01).collect()}
    want = dict(duck(sf01).execute(creatures.DISTINCT_NAMES_SQL).fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[m] - want[m]) <= 0.05 * want[m] for m in want)


def test_speed_quantiles_rank_within_one_percent(spark, sf01):
    got = race.race_speed_quantiles_approx(spark, sf01).collect()
    con = duck(sf01)
    speeds = {}
    for s, d, v in con.execute(f"SELECT session_key, driver_number, speed FROM ({race.TELEMETRY_SILVER_SQL})").fetchall():
        speeds.setdefault((s, d), []).append(v)
    for r in got:
        vals = sorted(speeds[(r.session_key, r.driver_number)])
        n = len(vals)
        assert r.samples == n
        for q, est in ((0.5, r.speed_p50), (0.95, r.speed_p95)):
            exact = max(1, int(-(-q * n // 1)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_gear_classifier_beats_majority(spark, sf01):
    pred = race.race_gear_classifier(spark, sf01)
    acc = pred.select(F.avg((F.col("predicted_gear") == F.col("n_gear")).cast("double"))).first()[0]
    tel = spark.read.parquet(os.path.join(sf01, "car_telemetry.parquet")).dropDuplicates().dropna()
    train = tel.where(F.col("session_key") % 5 != 0)
    top = train.groupBy("n_gear").count().orderBy(F.desc("count")).first()[0]
    base = pred.select(F.avg((F.col("n_gear") == top).cast("double"))).first()[0]
    assert acc >= 0.6 and acc > base


def test_record_conflicts_name_each_disagreeing_column(spark):
    rows = spark.createDataFrame(
        [(1, 7, "a", 5), (1, 7, "a ", 5), (1, 7, "a", 5), (1, 8, None, 5), (1, 8, "b", 6), (None, 9, "x", 1), (None, 9, "y", 1),
         (2, 7, "c", 1), (2, 7, "c", 1)], "session_key BIGINT, driver_number BIGINT, team STRING, n BIGINT")
    got = race.record_conflicts(rows, "t", ("session_key", "driver_number")).collect()
    assert sorted(map(tuple, got)) == [("t", "1/7", "team", ["a", "a "], False), ("t", "1/8", "n", ["5", "6"], False),
                                       ("t", "1/8", "team", ["b"], True)]


def test_a_finished_month_reports_nothing_pending(spark, sf001):
    import datetime as dt

    from quarry.session import fresh_run_dir

    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    drivers, sessions = read("race_drivers").limit(1), read("race_sessions").limit(1)
    # Made-up log in which every request of the month has landed.
    logs = race.request_grid(drivers, sessions).select(
        F.lit("car_data").alias("dimension"), "url", F.lit("2024-05-01 00:00:00").alias("created"))
    run = fresh_run_dir(spark, "finished-month")
    answers = lambda requests: requests.select("*", F.lit(200).alias("status"), F.lit("[]").alias("body"),
                                               F.lit(None).cast("string").alias("error"))
    report = race.daily_ingest(spark, drivers, sessions, logs, answers, dt.datetime(2024, 5, 2),
                               f"{run}/raw", f"{run}/log", f"{run}/silver", f"{run}/attempts")
    assert {r.step: r.value for r in report.collect()} == \
        {"pending": 0, "accepted": 0, "failed": 0, "silver_rows": 0, "retry_next_round": 0}
