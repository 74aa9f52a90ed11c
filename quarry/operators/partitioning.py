"""Partition-count helpers for Python-heavy or explode-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks (default: the cluster's cores).

    A landing read as fewer splits than there are cores (one small file, one
    row group) would run an expensive per-row step - HTML parsing, exploding
    nested documents, parsing large JSON bodies - in a few tasks. Such input
    is shuffled round-robin first. Input that already arrives in enough
    splits, as any large landing does, is left where it was read, and so are
    streams, whose micro-batches are planned by the stream source.
    """
    if df.isStreaming:
        return df
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
