"""Summaries of ordered samples that are built in pieces and put together.

A window over all samples of one key would sort a hot key in one task. Here each key's samples are cut
into chunks of time. Every chunk is ordered by itself and leaves one row: its first and last value and
the changes inside. Chunks are then joined end to end, where one more change may lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_changes(rows: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str,
                  **figures: Column) -> DataFrame:
    """One row per key and chunk: first, last and changes of ``value`` in ``order``, and the aggregates ``figures``.

    ``chunk`` must rise with the first column of ``order``. Rows without a chunk have no place in
    the order; they count in the figures only, and their first, last and changes are null.
    """
    inside = Window.partitionBy(*keys, chunk).orderBy(*order)
    stepped = rows.withColumn("_changed", F.col(value) != F.lag(value).over(inside))
    place, placed = F.struct(*order), F.col(chunk).isNotNull()
    return stepped.groupBy(*keys, chunk).agg(
        F.when(placed, F.min_by(value, place)).alias("first"), F.when(placed, F.max_by(value, place)).alias("last"),
        F.when(placed, F.count_if("_changed")).alias("changes"), *[column.alias(name) for name, column in figures.items()])


def join_chunks(chunks: DataFrame, keys: Sequence[str], chunk: str) -> DataFrame:
    """``chunks`` with ``changes`` raised by one where a chunk begins with another value than the one before ended."""
    order = Window.partitionBy(*keys).orderBy(chunk)
    between = F.col("first") != F.lag("last").over(order)
    return chunks.withColumn("changes", F.col("changes") + F.coalesce(between, F.lit(False)).cast("int"))
