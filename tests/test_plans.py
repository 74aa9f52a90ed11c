"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.dedupe import latest_per_key
from quarry.operators.keys import surrogate_keys
from quarry.plans import race

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_per_key_combines_before_the_shuffle(spark):
    # One key holds a third of the rows.
    df = spark.range(0, 3000).select((F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id"))).alias("k"),
                                     F.col("id").alias("t"))
    p = plan(latest_per_key(df, ["k"], ["t"]))
    assert "partial_max" in p and "Window" not in p


def test_surrogate_keys_broadcast_only_partition_offsets(spark):
    df = spark.range(0, 500).select((F.col("id") % 97).alias("a"), (F.col("id") % 89).alias("b")).distinct()
    p = plan(surrogate_keys(df, ["a", "b"]))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    before_broadcast = p.split("BroadcastExchange")[0]
    assert "SinglePartition" not in before_broadcast


def test_scans_read_only_needed_columns(spark, sf01):
    p = plan(race.fetch_outcomes(spark.read.parquet(f"{sf01}/fetch_attempts.parquet")))
    assert "elapsed_ms" not in p.split("ReadSchema:")[1].split("\n")[0]
    p = plan(race.rejected_responses(spark.read.parquet(f"{sf01}/fetch_attempts.parquet")))
    assert "PushedFilters" in p and "status" in p.split("PushedFilters:")[1].split("\n")[0]


def test_spread_only_when_input_has_fewer_splits_than_cores(spark):
    from quarry.operators.partitioning import spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(0, 100, 1, 1)
    many = spark.range(0, 100, 1, cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many) is many
    stream = spark.readStream.format("rate").load()
    assert spread(stream) is stream
