"""Flattening of nested documents: explode arrays, lift struct fields, fix names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_records(df: DataFrame, array_col: str, keep: Sequence[str] = (),
                    alias: str = "item") -> DataFrame:
    """One row per array element, its struct fields lifted beside ``keep``.

    A null or empty array drops the parent row.
    """
    exploded = df.select(*keep, F.explode(array_col).alias(alias))
    return exploded.select(*keep, f"{alias}.*")


def explode_outer_chain(df: DataFrame, steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Unnest several levels with ``explode_outer``.

    ``steps`` are ``(array path, alias)`` pairs applied in order; a later path
    may start from an earlier alias. A null or empty array keeps its parent
    with nulls, so childless documents survive.
    """
    out = df
    for path, alias in steps:
        out = out.withColumn(alias, F.explode_outer(F.col(path)))
    return out


def flatten_structs(df: DataFrame, items: Sequence[str]) -> DataFrame:
    """Select nested fields and whole structs (``"a.b.*"``) with no prefix, in order."""
    return df.select(*items)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop every column carrying one of ``names``, repeats included."""
    return df.drop(*names)


def dedupe_column_names(df: DataFrame, suffix: str = "_duplicated") -> DataFrame:
    """Rename repeated column names.

    The first use of a name keeps it, the second gets ``suffix``, the third
    ``suffix_2`` and so on. Names are compared without case, as Spark resolves
    them.
    """
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        low = name.lower()
        n = seen.get(low, 0)
        seen[low] = n + 1
        if n == 0:
            names.append(name)
        elif n == 1:
            names.append(f"{name}{suffix}")
        else:
            names.append(f"{name}{suffix}_{n}")
    return df.toDF(*names)


def select_except(df: DataFrame, *cols: str) -> DataFrame:
    """All columns but ``cols``."""
    return df.drop(*cols)
