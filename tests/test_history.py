"""Detail version history against a brute-force walk in plain Python."""

from __future__ import annotations

import json
import os

import pytest

from quarry.plans import creatures, weather


def brute_versions(rows):
    content_keys = [k for k in rows[0] if k != "date_ingestion"]
    distinct = {json.dumps(r, sort_keys=True, default=str): r for r in rows}.values()
    by_id = {}
    for r in distinct:
        by_id.setdefault(r["id"], []).append(r)
    out = []
    for rid, rs in by_id.items():
        rs.sort(key=lambda r: r["date_ingestion"])
        starts, prev = [], None
        for r in rs:
            content = json.dumps({k: r[k] for k in content_keys}, sort_keys=True, default=str)
            if content != prev:
                starts.append(r)
            prev = content
        for i, r in enumerate(starts):
            nxt = starts[i + 1]["date_ingestion"] if i + 1 < len(starts) else None
            out.append((rid, r["date_ingestion"], nxt, nxt is None, r["name"], r["base_experience"],
                        (r["species"] or {}).get("name")))
    return sorted(out, key=str)


@pytest.mark.parametrize("landing", ["sf0.01", "odd"])
def test_versions_match_brute_force(spark, data_root, landing):
    folder = os.path.join(data_root, landing)
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/creature_details.parquet").collect()]
    got = sorted((tuple(r) for r in creatures.creature_details_versions(spark, folder).collect()), key=str)
    assert got == brute_versions(rows)


def test_versions_of_a_hot_id_match_brute_force(spark):
    # Made-up history: one id holds most rows, spread over many hours, with repeats and reverts.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        rid = 1 if i % 4 else 2 + i % 7
        day, hour, minute = 1 + i // 1440, (i // 60) % 24, i % 60
        name = rnd.choice(["a", "b", "b", "c"])
        rows.append({"id": rid, "name": name, "base_experience": rnd.choice([None, 1, 2]),
                     "species": {"name": rnd.choice(["s", "t"]), "url": "u"},
                     "date_ingestion": f"2024-03-{day:02d} {hour:02d}:{minute:02d}:00"})
    rows += rows[:50]
    schema = ("id BIGINT, name STRING, base_experience BIGINT, species STRUCT<name: STRING, url: STRING>, "
              "date_ingestion STRING")
    df = spark.createDataFrame([(r["id"], r["name"], r["base_experience"], r["species"], r["date_ingestion"])
                                for r in rows], schema)
    got = sorted((tuple(r) for r in creatures.detail_versions(df).collect()), key=str)
    assert got == brute_versions(rows)


def test_request_plan_urls(spark, sf01):
    plan = weather.weather_request_plan(spark, sf01).collect()
    assert plan and all(r.request_date == "2024-12-18" for r in plan)
    assert all(r.url.startswith(weather.DEFAULT_BASE + "q=") and r.url.endswith("&dt=2024-12-18") for r in plan)
    assert all(" " not in r.url for r in plan)


def test_gold_rebuild_is_repeatable(spark, sf01):
    first = sorted(tuple(r) for r in weather.weather_dim_moon(spark, sf01).collect())
    second = sorted(tuple(r) for r in weather.weather_dim_moon(spark, sf01).collect())
    assert first == second
