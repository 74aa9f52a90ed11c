"""Keyed tables that grow batch by batch: append the batch, take the newest row per key on read.

A merge only adds files, so its cost follows the size of the batch, and a
stop at any point leaves all earlier rows in place. A batch written again
after a stop adds equal rows, which the reader folds into one. ``compact``
writes the current rows to a new folder when the batches have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.dedupe import latest_per_key

BATCH = "merge_batch"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def merge_batch(path: str, rows: DataFrame, number: int = 0) -> None:
    """Add ``rows`` to the keyed table at ``path`` as batch ``number``."""
    rows.withColumn(BATCH, F.lit(number).cast("bigint")).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[str | Column] = (BATCH,)) -> DataFrame:
    """Per key the row with the greatest ``order``; keys match null-safely.

    The default order lets a later batch replace the rows of earlier ones.
    With an order taken from the rows, batches may arrive in any order.
    """
    rows = spark.read.parquet(path)
    return latest_per_key(rows, keys, order, columns=[c for c in rows.columns if c != BATCH])


def compact(spark: SparkSession, path: str, target: str, keys: Sequence[str],
            order: Sequence[str | Column] = (BATCH,)) -> None:
    """Write the current rows of ``path``, with their batch numbers, to the new folder ``target``.

    Later batches are merged into ``target``; the old folder stays for its readers.
    """
    latest_per_key(spark.read.parquet(path), keys, order).write.parquet(target)
