"""Changes counted in pieces equal those of a plain walk. The samples are made up for the test."""

from __future__ import annotations

import random

import pytest

from quarry.plans.race_season import driving_figures

SCHEMA = ("date string, session_key long, meeting_key long, driver_number long, n_gear long, rpm long, speed long, "
          "throttle long, brake long, drs long")


def samples():
    """Half of all samples belong to one driver; some repeat, some share an instant, some have no readable time."""
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        driver = rng.choice([17, 17, 17, 1, 2, 3])
        second = rng.randrange(0, 600, 1 + driver % 3)
        date = rng.choice([f"2024-05-01T12:{second // 60:02}:{second % 60:02}+00:00"] * 30 + ["n/a"])
        rows.append((date, 5, 1, driver, rng.randrange(9), 100, rng.randrange(300), 1, 0, None))
    return rows + rows[:50] + [("n/a", 6, 1, 4, 2, 1, 10, 1, 0, None)]


@pytest.mark.parametrize("seconds", [1, 7, 60, 100_000])
def test_gear_changes_equal_a_walk(spark, seconds):
    found = driving_figures(spark.createDataFrame(samples(), SCHEMA), seconds).collect()
    by_pair = {}
    for row in set(samples()):
        by_pair.setdefault((row[1], row[3]), []).append(row)
    assert {(r.session_key, r.driver_number): (r.samples, r.max_speed, r.gear_changes) for r in found} == {
        pair: (len(rows), max(r[6] for r in rows),
               sum(a[1] != b[1] for a, b in zip(walk, walk[1:])))
        for pair, rows in by_pair.items() for walk in [sorted((r[0], r[4]) for r in rows if r[0] != "n/a")]}


def test_samples_without_copies_give_the_same_figures_from_fewer_columns(spark):
    telemetry = spark.createDataFrame(samples(), SCHEMA)
    plain = driving_figures(telemetry.distinct().localCheckpoint(), copies=False)
    assert sorted(plain.collect()) == sorted(driving_figures(telemetry).collect())
    assert "throttle" not in plain._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
