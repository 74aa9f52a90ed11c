"""Joins of wide rows with a table that is often small, and tables written between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_run_dir

#: Most that a join copies to all executors: rows, and bytes of their text form.
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 1 << 28


def join_counted(wide: DataFrame, rows: DataFrame, on: str | Column, how: str) -> DataFrame:
    """Join ``wide`` with ``rows``, which must be cheap to read twice.

    Few and short rows go to every executor and ``wide`` stays where it is. Otherwise both
    sides are shuffled.
    """
    count, size = rows.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    small = count <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES
    return wide.join(F.broadcast(rows) if small else rows, on, how)


def free_name(rows: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as no column of ``rows`` has."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def written(rows: DataFrame) -> DataFrame:
    """Store ``rows`` as Parquet in the shared checkpoint folder and read them back.

    Cuts the lineage like a checkpoint, but takes a third of the space or less.
    """
    path = fresh_run_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
