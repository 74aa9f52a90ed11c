"""The manifest against a plain Merkle tree. The documents are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, index string"


def documents():
    rng = random.Random(2)
    sources = [None, "", "a", "é", "B", "z" * 30] + [f"s{i}" for i in range(9)]
    rows = [(i, rng.choice(sources[:3] if i % 3 else sources), rng.choice([None, "en"]), rng.choice([None, 4]),
             rng.choice([None, "", "é\nb", f"text {i}\n"]), "x", "y") for i in range(400)]
    return rows + [(i, "lone" + str(i), "en", 1, "x", "", "") for i in (900, 901)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root of the nodes, and the runs that each passes on its way up as (own place, run)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            way.append((i % 3, nodes[i - i % 3:i - i % 3 + 3]))
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def plain(rows, changed):
    """(id, leaf, subroot, root, proof digest, folded root, verified) of every row."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([leaf(r) for r in sources[s]]) for s in names}
    root, upper = tree([inner[s][0] for s in names])
    out = []
    for s, above in zip(names, upper):
        for row, way in zip(sources[s], inner[s][1]):
            now, siblings = leaf(changed(row)), ""
            for place, run in way + above:
                siblings += "".join(run[:place] + run[place + 1:])
                now = digest("".join(run[:place] + [now] + run[place + 1:]))
            out.append((row[0], leaf(row), inner[s][0], root, digest(siblings), now, now == root))
    return sorted(out, key=str)


def without_lines(row):
    return row[:4] + (row[4].replace("\n", "") if row[4] and row[0] is not None and row[0] % 2 == 0 else row[4],) + row[5:]


@pytest.mark.parametrize("levels", [8, 1, 2])
def test_proofs_match_a_plain_tree(spark, levels):
    rows = documents()
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), levels=levels)
    checked = merkle.check_rows(manifest, spark.createDataFrame([without_lines(r) for r in rows], SCHEMA))
    found = checked.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(), "folded_root", "verified")
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, without_lines)
    assert 0 < checked.where("verified").count() < len(rows)


@pytest.mark.parametrize("rows", [
    [(1, "a", None, None, "one", "", "")],
    [(1, "a", None, None, "same", "", "")] * 5 + [(None, None, None, None, None, "", "")] * 2,
    [(i, "a", None, None, "x", "", "") for i in range(4)],
])
def test_few_and_repeated_rows(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    found = merkle.check_rows(merkle.build_manifest(frame), frame).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(), "folded_root", "verified")
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, lambda r: r)


def test_empty_tables_and_missing_rows(spark):
    frame = spark.createDataFrame(documents(), SCHEMA)
    nothing = merkle.build_manifest(frame.limit(0))
    assert nothing.root is None and merkle.check_rows(nothing, frame).count() == 0
    checked = merkle.check_rows(merkle.build_manifest(frame), frame.where("doc_id != 7"))
    assert [tuple(r) for r in checked.where("not verified").select("doc_id", "folded_root").collect()] == [(7, None)]


def test_places_count_up_in_order_of_completion():
    for leaves in range(1, 60):
        levels = merkle.height(leaves)
        found = sorted((p, k) for k in range(levels + 1) for p in merkle.places(k, leaves).tolist())
        assert [p for p, _ in found] == list(range(len(found)))
        assert found[-1][1] == levels
