"""Repeatable surrogate keys without a single-partition sort.

A global ``row_number()`` plans every row into one task. Instead the rows are
range-partitioned and sorted once, the result is checkpointed so partition
boundaries and row order are fixed, and each row's key is its partition's
offset (a running sum over one count per partition) plus its index inside the
partition. Only the per-partition counts - one row per partition - are
broadcast, so nothing that grows with the data passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_INDEX_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def surrogate_keys(df: DataFrame, order: Sequence[str], key: str = "id",
                   start: int = 1) -> DataFrame:
    """Number rows ``start..`` in ascending ``order``, nulls first.

    The numbering depends only on the data, not on partitioning or cluster
    size. Rows should be distinct on ``order`` for the numbering to be unique
    as well as repeatable.
    """
    columns = df.columns
    ordered = materialize(df.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = (tagged
              .withColumn("_part", F.shiftright("_mid", _INDEX_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _INDEX_BITS) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    return keyed.select((F.col("_offset") + F.col("_pos") + F.lit(start)).alias(key), *columns)


def extend_keys(dimension: DataFrame, tuples: DataFrame, order: Sequence[str], key: str = "id") -> DataFrame:
    """Rows for the ``tuples`` that ``dimension`` lacks, numbered after its greatest key.

    ``order`` names the attributes, which both sides have; nulls equal nulls. Keys already given
    out stay as they are, and tuples that are all known give no rows.
    """
    known = dimension.select(*[F.col(c).alias(f"_{c}") for c in order])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in order]
    last = dimension.agg(F.max(key)).first()[0] or 0
    return surrogate_keys(tuples.join(known, same, "left_anti"), order, key, start=last + 1)
