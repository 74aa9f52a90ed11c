"""Comparison of two stored tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes over all columns, told apart by their seeds.

    Rows that are equal in all columns, nulls included, have equal fingerprints. The hash skips
    nulls, so a text of null marks goes with the values.
    """
    nulls = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in df.columns])
    values = [F.col(f"`{c}`") + F.lit(0.0) if t == "double" else F.col(f"`{c}`") for c, t in df.dtypes]
    return [F.xxhash64(F.lit(seed), nulls, *values).alias(f"h{seed}") for seed in (1, 2)]


def compare_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row: rows_first, rows_second, and only_first, only_second, the rows without a partner in the other table.

    Equal rows pair off one to one, so a repeated row that one table lacks is found. Both tables
    must have the same columns. Only fingerprints and counts are shuffled.
    """
    if [(n.lower(), t) for n, t in first.dtypes] != [(n.lower(), t) for n, t in second.dtypes]:
        raise ValueError("the tables have different columns")
    sides = [df.select(*row_fingerprint(df), F.lit(n).alias("n")) for n, df in enumerate((first, second))]
    counted = sides[0].unionByName(sides[1]).groupBy("h1", "h2").agg(
        F.count_if(F.col("n") == 0).alias("a"), F.count_if(F.col("n") == 1).alias("b"))

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    more = F.col("a") - F.col("b")
    return counted.agg(total(F.col("a"), "rows_first"), total(F.col("b"), "rows_second"),
                       total(F.greatest(more, F.lit(0)), "only_first"), total(F.greatest(-more, F.lit(0)), "only_second"))
