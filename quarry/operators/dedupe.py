"""Deduplication and newest-per-key selection.

Top-1 per key is written as a grouped ``max`` over a struct whose leading
fields are the ordering columns. Spark sorts each input partition by key and
aggregates it before the shuffle, so a hot key sends one row from each partition
instead of being sorted whole in one task, as a window would do it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; nulls equal nulls.

    The rows are shuffled before any are compared. Compared where they are read, the distinct rows
    of a whole input split would have to fit one task's memory. Fractions are left to the comparison,
    as Spark would shuffle by them once more.
    """
    exact = [F.col(f"`{c}`") for c, kind in df.dtypes if not any(t in kind for t in ("float", "double"))]
    return df.repartition(*exact).dropDuplicates() if exact else df.dropDuplicates()


def distinct_keys(df: DataFrame, *cols: str, drop_null: bool = True) -> DataFrame:
    """Unique values of the key columns (rows with a null key dropped by default)."""
    out = df.select(*cols)
    if drop_null:
        out = out.dropna(how="any", subset=list(cols))
    return out.distinct()


def distinct_tuples(df: DataFrame, *cols: str) -> DataFrame:
    """Unique attribute combinations, null ones included."""
    return df.select(*cols).distinct()


def count_rows(df: DataFrame, name: str = "records") -> DataFrame:
    """One-row DataFrame holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` values.

    ``order`` holds the ranking expressions, most significant first. Rows tied
    on all of them are told apart by the remaining columns, so the choice is
    repeatable. ``columns`` lists the output columns (default: all of ``df``).
    Map columns cannot be compared and must not be among them.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else df.columns
    payload = [c for c in columns if c not in keys]
    ranks = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[r.alias(f"_o{i}") for i, r in enumerate(ranks)],
                      *[F.col(c).alias(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload]).select(*columns)
