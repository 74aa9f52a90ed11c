"""Dimension lookups: attach a surrogate key to fact rows by attribute equality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(fact: DataFrame, dim: DataFrame, on: Mapping[str, str], key: str,
               alias: str | None = None, null_safe: bool = False) -> DataFrame:
    """Left-join ``fact`` to ``dim`` and add the dimension's ``key``.

    ``on`` maps fact columns to dimension columns. With plain equality a null
    attribute never matches and the key stays null; ``null_safe=True`` matches
    nulls to nulls. Joining on fewer columns than make a dimension row unique
    multiplies fact rows, one per matching dimension row.

    The join strategy is left to the optimizer: adaptive execution broadcasts
    the dimension when its measured size is under the broadcast threshold and
    otherwise shuffles both sides on the join columns.
    """
    out_name = alias or key
    renamed = dim.select(F.col(key).alias(out_name),
                         *[F.col(d).alias(f"_lk{i}") for i, d in enumerate(on.values())])
    conds = []
    for i, f in enumerate(on.keys()):
        left, right = fact[f], renamed[f"_lk{i}"]
        conds.append(left.eqNullSafe(right) if null_safe else left == right)
    joined = fact.join(renamed, conds, "left")
    return joined.select(*[fact[c] for c in fact.columns], renamed[out_name])
