"""Hard negatives against a plain version with Python integers. The vectors are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"


def vectors(count=260, width=6):
    rng = random.Random(11)
    rows = [(i, [round(rng.gauss(0.2, 0.5), 1) for _ in range(width)], rng.choice([0, 0, 0, 1, 2]), "a", "b") for i in range(count)]
    rows += [(400 + i, rows[i][1], 1, "a", "b") for i in range(40)]  # equal vectors, so scores tie
    rows += [(500, None, 1, "", ""), (501, [1.0, None] * 3, 1, "", ""), (502, [math.nan] * 6, 1, "", ""),
             (503, [math.inf] * 6, 1, "", ""), (504, [1.0] * 6, None, "", ""), (None, [1.0] * 6, 1, "", ""),
             (510, [1.0] * 3, 1, "", ""), (520, [1.0] * 3, 0, "", ""), (530, [2.0] * 3, 1, "", ""), (540, [], 1, "", "")]
    return rows


def plain(rows, every, positives=5, negatives=3):
    sound = {k: ([math.floor(256 * float(np.float32(x))) for x in v], lab) for k, v, lab, *_ in rows
             if k is not None and v is not None and lab is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for key, (vector, label) in sound.items():
        if key % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, w)), k, lab) for k, (w, lab) in sound.items()
                        if k != key and len(w) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            allowed = [(-n, k) for n, k, lab in scored if lab != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(key, positive, rank + 1, k, -p, n) for rank, (n, k) in enumerate(allowed)]
    return sorted(out)


@pytest.mark.parametrize("group, tile", [(8192, 1 << 21), (50, 300)])
def test_negatives_match_a_plain_search(spark, monkeypatch, group, tile):
    monkeypatch.setattr(hn, "ROW_GROUP", group)
    monkeypatch.setattr(hn, "ANCHOR_GROUP", group // 5)
    monkeypatch.setattr(hn, "TILE", tile)
    found = hn.mine_hard_negatives(spark.createDataFrame(vectors(), SCHEMA), F.col("id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got == plain(vectors(), 10)
    assert len(got) > 100


@pytest.mark.parametrize("width, size", [(3, 2 ** 24), (64, 300), (700, 20_000), (9000, 5_000)])
def test_scores_are_exact(width, size):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-size, size + 1, (7, width)) for _ in range(2))
    left[0], right[0], right[1] = size, size, -size
    want = left.astype(object) @ right.T.astype(object)
    primes = hn.moduli(width, float(width * size * size))
    got = hn.exact_scores(hn.residues(left.astype(float), primes), hn.residues(right.astype(float), primes), primes)
    assert (got == want).all()


def test_nothing_to_mine(spark):
    for rows in ([], [(10, [1.0, 2.0], 1, "", "")], [(10, [1.0], 1, "", ""), (11, [1.0], 2, "", "")]):
        assert hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).count() == 0
