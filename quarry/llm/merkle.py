"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of a source, in order of their ids, form a tree in which each
run of ``ARITY`` neighbours, the last one maybe shorter, becomes one node. The roots of the
sources form a tree in the same way, and its root stands for the dataset. Digests are SHA-256
over the hexadecimal digests of the run.

Nodes are kept in a log. A builder takes an aligned block of up to 3**8 nodes and
writes all nodes above them in the order in which they are complete: a node comes right after
the last node below it. So the place of any node follows from the sizes of the subtrees before
it, and a proof is read by position without an index. Where a tree has several blocks, their
last nodes are the input of the next tier of builders. Each tier is about 6,561 times smaller
than the one below, and no task holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.joins import written
from quarry.operators.keys import surrogate_keys

ARITY, LEVELS = 3, 8
LOG = "tree long, block long, total long, nodes binary"
#: Stands in a proof step where the digest that is being checked belongs.
OWN = "*"


class Manifest(NamedTuple):
    """``entries``: (id, tree, index, total, digest), one per row. ``tiers`` and ``top``: the logs of the source trees and
    of the tree over them, lowest tier first. ``subroots``: (tree, index, digest). ``root``: hexadecimal. ``levels``: of a block."""

    entries: DataFrame
    tiers: list[DataFrame]
    subroots: DataFrame
    top: list[DataFrame]
    root: str | None
    levels: int


def leaf_digest(fields: Sequence[str]) -> Column:
    """Digest of a row: of each field a dash if it is null, else its length in bytes, a colon and its text."""
    texts = [F.col(f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


# ---------------------------------------------------------------- the log

def height(leaves: int) -> int:
    """Levels above so many leaves."""
    levels = 0
    while ARITY ** levels < leaves:
        levels += 1
    return levels


def places(level: int, leaves: int) -> np.ndarray:
    """Positions in the log of all nodes of a level, over a block of so many leaves."""
    begin = np.arange(0, leaves, ARITY ** level)
    before = sum(begin // ARITY ** t for t in range(height(leaves) + 1))
    covered = np.minimum(leaves, begin + ARITY ** level) - begin
    return before + sum(-(-covered // ARITY ** t) for t in range(level + 1)) - 1


def build_block(group: pa.Table, levels: int) -> pa.Table:
    """The log of one block; its last node is the block's root.

    It reaches the root of the tree, or the top of a full block where the tree goes on above.
    """
    group = group.sort_by("index")
    tree, index, total = (group[c][0].as_py() for c in ("tree", "index", "total"))
    level = [d.hex() for d in group["digest"].to_pylist()]
    found = {}
    for k in range(min(levels, height(total)) + 1):
        found |= zip(places(k, len(group)).tolist(), level)
        level = [hashlib.sha256("".join(level[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(level), ARITY)]
    nodes = bytes.fromhex("".join(found[i] for i in range(len(found))))
    return pa.table({"tree": [tree], "block": [index // ARITY ** levels], "total": [total], "nodes": pa.array([nodes], pa.binary())})


def build_tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Logs over (tree, index, total, digest), tier by tier until every tree has one root."""
    size = ARITY ** levels
    most, tiers = nodes.agg(F.max("total")).first()[0] or 0, []
    while most:
        blocks = nodes.select("tree", "index", "total", "digest").groupBy("tree", F.floor(F.col("index") / size))
        tiers.append(written(blocks.applyInArrow(lambda group: build_block(group, levels), LOG)))
        nodes = tiers[-1].where(F.col("total") > size).select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("total") / size).alias("total"), last_node().alias("digest"))
        most = -(-most // size) if most > size else 0
    return tiers


def last_node() -> Column:
    return F.substring("nodes", -32, 32)


def finished(tiers: list[DataFrame], levels: int) -> list[DataFrame]:
    """Per tier the (tree, digest) of the trees that end there."""
    return [t.where(F.col("total") <= ARITY ** levels).select("tree", last_node().alias("digest")) for t in tiers]


def build_manifest(rows: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_col: str = "doc_id", source_col: str = "source", levels: int = LEVELS) -> Manifest:
    """Store the leaves and the log of a dataset under the shared checkpoint folder.

    The root depends on the rows alone, not on their order or partitioning. Leaves are ordered by
    id, then digest, and sources by their bytes; nulls come first. Rows may repeat: each is a
    leaf. An empty table has no root. ``levels`` sets the size of a builder's block.
    """
    leaves = written(rows.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), leaf_digest(fields).alias("digest")))
    numbered = surrogate_keys(leaves, ["source", "id", "digest"], key="n", start=0)
    # A tree is named by the number of its first leaf, so trees are in the order of their sources.
    trees = numbered.groupBy(F.col("source").alias("of")).agg(F.min("n").alias("tree"), F.count(F.lit(1)).alias("total"))
    entries = written(numbered.join(trees, F.col("source").eqNullSafe(F.col("of")))
                      .select("id", "tree", (F.col("n") - F.col("tree")).alias("index"), "total", "digest"))
    tiers = build_tiers(entries, levels)
    if not tiers:
        return Manifest(entries, [], entries.select("tree", "index", "digest"), [], None, levels)
    subroots, *rest = finished(tiers, levels)
    for more in rest:
        subroots = subroots.unionByName(more)
    subroots = written(surrogate_keys(subroots, ["tree"], key="index", start=0))
    count = F.lit(subroots.count()).cast("long")
    top = build_tiers(subroots.select(F.lit(-1).cast("long").alias("tree"), "index", count.alias("total"), "digest"), levels)
    return Manifest(entries, tiers, subroots, top, finished(top, levels)[-1].first()["digest"].hex(), levels)


# ---------------------------------------------------------------- proofs

def steps_in_block(nodes: bytes, leaves: int, levels: int) -> tuple[list[str], np.ndarray]:
    """The distinct steps of a block, and for each of its leaves the numbers of those on its way up."""
    steps, ways = [], []
    for k in range(levels):
        digests = [nodes[32 * p:32 * p + 32].hex() for p in places(k, leaves).tolist()]
        ways.append(len(steps) + np.arange(leaves) // ARITY ** k)
        for i in range(len(digests)):
            run = i - i % ARITY
            steps.append("".join(digests[run:i]) + OWN + "".join(digests[i + 1:run + ARITY]))
    return steps, np.array(ways, np.int64).reshape(len(ways), leaves).T


def prove_block(rows: pa.Table, logs: pa.Table, levels: int) -> pa.Table:
    """The rows of one block with the steps from each up to the root of the dataset."""
    names = [n for n in rows.column_names if n != "block"]
    if not len(rows) or not len(logs):
        return rows.select(names).slice(0, 0).append_column("steps", pa.array([], pa.list_(pa.string())))
    log = logs.to_pylist()[0]
    size = ARITY ** levels
    leaves = min(size, log["total"] - size * log["block"])
    steps, ways = steps_in_block(log["nodes"], leaves, min(levels, height(log["total"])))
    above = np.broadcast_to(np.arange(len(log["above"])) + len(steps), (len(rows), len(log["above"])))
    chosen = np.hstack([ways[rows["index"].to_numpy() % size], above])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * chosen.shape[1], pa.int32()),
                                     pa.array(steps + log["above"], pa.string()).take(pa.array(chosen.ravel())))
    return rows.select(names).append_column("steps", lists)


def proofs(rows: DataFrame, tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``rows``, which have a tree and an index, with their steps; ``above`` has the steps from each tree's root."""
    size = ARITY ** levels
    for tier in reversed(range(len(tiers))):
        log = tiers[tier]
        ending = log.where(F.col("total") <= size).join(above, "tree")
        logs = ending if tier == len(tiers) - 1 else ending.unionByName(
            log.where(F.col("total") > size).join(higher, ["tree", "block"]))
        of = rows if tier == 0 else tiers[tier - 1].where(F.col("total") > size).select("tree", F.col("block").alias("index"))
        block = F.floor(F.col("index") / size)
        schema = ", ".join(f"`{n}` {t}" for n, t in of.dtypes) + ", steps array<string>"
        found = (of.withColumn("block", block).groupBy("tree", "block").cogroup(logs.groupBy("tree", "block"))
                 .applyInArrow(lambda group, log: prove_block(group, log, levels), schema))
        if tier == 0:
            return found
        higher = written(found.select("tree", F.col("index").alias("block"), F.col("steps").alias("above")))
    return rows.withColumn("steps", F.array().cast("array<string>"))


def check_rows(manifest: Manifest, rows: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
               id_col: str = "doc_id") -> DataFrame:
    """Check a copy of the dataset against its manifest: one row per entry.

    Columns: the id column, leaf, subroot and root as recorded; steps, the proof from the leaf to the
    root, each with ``OWN`` in place of the digest from below; folded_root, what the row's present
    content gives along these steps; verified, whether that is the root. A row that is gone has a
    null folded_root and isn't verified. Rows that are not in the manifest are not reported. Where
    an id repeats, entries and rows are paired in the order of their digests.
    """
    def in_order(side: DataFrame) -> DataFrame:
        return side.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("digest")))

    present = in_order(rows.select(F.col(id_col).alias("id"), leaf_digest(fields).alias("digest"))) \
        .select(F.col("id").alias("present_id"), F.col("copy").alias("present_copy"), F.col("digest").alias("found"))
    same = F.col("id").eqNullSafe(F.col("present_id")) & (F.col("copy") == F.col("present_copy"))
    paired = in_order(manifest.entries).join(present, same, "left").select("id", "tree", "index", "digest", "found")

    root = manifest.subroots.select(F.lit(-1).cast("long").alias("tree"), F.array().cast("array<string>").alias("above")).limit(1)
    numbered = manifest.subroots.select(F.lit(-1).cast("long").alias("tree"), "index", F.col("tree").alias("of"))
    above = written(proofs(numbered, manifest.top, root, manifest.levels).select(F.col("of").alias("tree"), F.col("steps").alias("above")))
    subroots = manifest.subroots.select("tree", F.lower(F.hex("digest")).alias("subroot"))
    proved = proofs(paired, manifest.tiers, above, manifest.levels).join(subroots, "tree")
    folded = F.aggregate("steps", F.lower(F.hex("found")), lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))
    return proved.select(F.col("id").alias(id_col), F.lower(F.hex("digest")).alias("leaf"), "subroot",
                         F.lit(manifest.root).cast("string").alias("root"), "steps", folded.alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest() -> Column:
    """Digest over all sibling digests of a proof, from the leaf's up."""
    return F.sha2(F.replace(F.concat_ws("", "steps"), F.lit(OWN), F.lit("")), 256)
