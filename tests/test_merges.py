"""Batch merges: idempotent upserts, versions closed by changed documents, isolated failures."""

from __future__ import annotations

from pyspark.sql import functions as F
from quarry.operators.merge import compact, current_rows, merge_batch
from quarry.plans import creatures, race
from quarry.session import fresh_run_dir

SCHEMA = ("id BIGINT, name STRING, base_experience BIGINT, species STRUCT<name: STRING, url: STRING>, "
          "date_ingestion STRING")


def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_twice_changes_nothing_and_older_never_wins(spark):
    path = fresh_run_dir(spark, "upsert")
    new = spark.createDataFrame([(1, "b", "2024-02-01 00:00:00"), (2, "x", "2024-01-01 00:00:00")],
                                "id BIGINT, v STRING, t STRING")
    old = spark.createDataFrame([(1, "a", "2024-01-01 00:00:00")], "id BIGINT, v STRING, t STRING")
    for number, batch in enumerate((new, new, old)):
        merge_batch(path, batch, number)
    assert sorted((r.id, r.v) for r in current_rows(spark, path, ["id"], ["t"]).collect()) == [(1, "b"), (2, "x")]


def test_a_stop_inside_a_merge_loses_no_rows(spark):
    path = fresh_run_dir(spark, "stopped")
    first = spark.range(100).withColumn("v", F.lit("first"))
    second = spark.range(50, 120).withColumn("v", F.lit("second"))
    merge_batch(path, first, 0)
    # Made-up fault: only some files of the second batch arrived before the stop.
    merge_batch(path, second.where("id % 3 = 0"), 1)
    stopped = {r.id: r.v for r in current_rows(spark, path, ["id"]).collect()}
    assert set(range(100)) <= set(stopped)
    merge_batch(path, second, 1)
    want = {i: "second" if i >= 50 else "first" for i in range(120)}
    assert {r.id: r.v for r in current_rows(spark, path, ["id"]).collect()} == want


def test_a_merge_leaves_earlier_files_alone_and_compaction_keeps_the_rows(spark):
    run = fresh_run_dir(spark, "compacted")
    merge_batch(f"{run}/t", spark.range(100).withColumn("v", F.lit(0)), 0)
    before = set(spark.read.parquet(f"{run}/t").inputFiles())
    merge_batch(f"{run}/t", spark.range(3).withColumn("v", F.lit(1)), 1)
    assert before < set(spark.read.parquet(f"{run}/t").inputFiles())
    compact(spark, f"{run}/t", f"{run}/small", ["id"])
    merge_batch(f"{run}/small", spark.range(2).withColumn("v", F.lit(2)), 2)
    assert spark.read.parquet(f"{run}/small").count() == 102
    got = {r.id: r.v for r in current_rows(spark, f"{run}/small", ["id"]).collect()}
    assert got == {i: 2 if i < 2 else 1 if i < 3 else 0 for i in range(100)}


def test_changed_document_closes_the_open_version(spark):
    run = fresh_run_dir(spark, "versions")
    first = docs(spark, [(7, "a", 1, {"name": "s", "url": "u"}, "2024-01-01 10:00:00")])
    merge_batch(run, first, 0)
    opened = creatures.current_versions(spark, run).collect()
    assert [(r.valid_from, r.valid_to, r.is_current) for r in opened] == [("2024-01-01 10:00:00", None, True)]
    changed = docs(spark, [(7, "b", 1, {"name": "s", "url": "u"}, "2024-02-01 10:00:00")])
    merge_batch(run, changed, 1)
    merge_batch(run, changed, 1)
    rows = sorted((r.valid_from, r.valid_to, r.is_current, r.name)
                  for r in creatures.current_versions(spark, run).collect())
    assert rows == [("2024-01-01 10:00:00", "2024-02-01 10:00:00", False, "a"),
                    ("2024-02-01 10:00:00", None, True, "b")]


def test_a_failing_dataset_does_not_stop_the_others(spark, sf01):
    report = {r.table_name: (r.rows_read, r.rows_written)
              for r in race.promote_silver(spark, sf01, ("race_meetings", "no_such_dataset", "race_sessions"))
              .collect()}
    assert report["no_such_dataset"] == (None, None)
    assert report["race_meetings"][0] > 0 and report["race_sessions"][1] > 0


def test_upserts_in_any_batch_order_equal_the_per_key_newest(spark):
    import random

    rnd = random.Random(5)
    # Made-up keyed rows: (key, time, value), null keys and ties on time included.
    rows = [(rnd.choice([None, *range(40)]), rnd.randint(0, 20), f"v{i}") for i in range(400)]
    want = {}
    for k, t, v in rows:
        if k not in want or (t, v) > want[k]:
            want[k] = (t, v)
    batches = [rows[i::5] for i in range(5)]
    for trial in range(2):
        order = batches[:] + [batches[0]]
        rnd.shuffle(order)
        path = fresh_run_dir(spark, f"upsert-order-{trial}")
        for number, batch in enumerate(order):
            merge_batch(path, spark.createDataFrame(batch, "k BIGINT, t BIGINT, v STRING"), number)
        got = {r.k: (r.t, r.v) for r in current_rows(spark, path, ["k"], ["t", "v"]).collect()}
        assert got == want


def test_period_replacement_matches_a_plain_model(spark):
    import random

    rnd = random.Random(9)
    path = fresh_run_dir(spark, "period-model")
    model = {}
    for step in range(4):
        # Made-up rerun: some requests of some months landed again with new values.
        batch = {(rnd.choice(["d1", "d2", None]), f"u{rnd.randint(0, 6)}", rnd.choice(["2024-01", "2024-02", None])):
                 f"s{step}-{i}" for i in range(12)}
        rows = [(d, u, m, v) for (d, u, m), v in batch.items()]
        df = spark.createDataFrame(rows, "dimension STRING, url STRING, month STRING, v STRING")
        merge_batch(path, df, step)
        model.update(batch)
        got = {(r.dimension, r.url, r.month): r.v for r in current_rows(spark, path, ["dimension", "url", "month"]).collect()}
        assert got == model


def test_log_lines_without_a_readable_time(spark, tmp_path):
    """Made-up log: such lines keep their best line per request and never become the current month."""
    lines = [("race", "car_data", "u1", "p", "n/a", "9"), ("race", "car_data", "u1", "p", "soon", "3"),
             ("race", "car_data", "u2", "p", "2024-05-01 10:00:00", "4"), ("race", "car_data", "u2", "p", "2024-05-02 10:00:00", "2")]
    logs = spark.createDataFrame(lines, "project STRING, dimension STRING, url STRING, path STRING, created STRING, total_rows STRING")
    logs.write.parquet(f"{tmp_path}/load_logs.parquet")
    got = {(r.url, r.landed_month): r.total_rows for r in race.race_load_log_typed(spark, str(tmp_path)).collect()}
    assert got == {("u1", None): 9, ("u2", "2024-05"): 2}
    assert race.latest_log_month(logs) == "2024-05"
    grid = spark.createDataFrame([("u1",), ("u2",)], "url STRING")
    assert [r.url for r in race.pending_requests(grid, logs, race.latest_log_month(logs)).collect()] == ["u1"]
    assert race.pending_requests(grid, logs, race.latest_log_month(logs.where("url = 'u1'"))).count() == 2
