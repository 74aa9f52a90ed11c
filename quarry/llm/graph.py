"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node a to the smallest of them (and of a itself).

    With ``both_ways`` only larger neighbours move; otherwise links run from the
    larger to the smaller end, and a moves too.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = links.join(smallest, "a")
    if both_ways:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); component is its smallest id.

    Each round is two groupings and two joins. The number of rounds grows with the
    logarithm of the longest chain. Links from an id to itself are passed over.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    state = F.struct(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum("b"))
    while True:
        found = now.agg(state.alias("state")).first()["state"]
        if found == before or not found[0]:
            break
        before = found
        now = materialize(_to_smallest(_to_smallest(now, True), False))
    roots = now.select(F.col("b").alias("id")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))
