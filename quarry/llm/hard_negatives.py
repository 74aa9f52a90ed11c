"""Hard negatives: for an anchor and each of its positives, the best rows of other labels within a score window.

Scores are exact integer inner products, from a matrix product in a residue number system.
Components are reduced modulo several small primes; in each residue the product of two
matrices stays below 2**24, so float32 computes it without rounding. The Chinese remainder
theorem turns the residues back into the signed score. As many primes are used as the largest
possible score needs.

Anchors and rows are dealt into groups of bounded size, and each pair of groups is one cell of
work. The first pass finds the positives, comparing only rows of equal label. The second
scores each anchor with all rows of other labels, sorts them once and cuts every window from
the sorted scores. Partial results hold a few rows per anchor and cell and are merged by rank.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.joins import written

ANCHOR_GROUP, ROW_GROUP, GROUP_NUMBERS = 4096, 8192, 1 << 23
#: Cells of a score matrix held at once.
TILE = 1 << 21
#: Vectors with a greater squared length take no part, so 100 times any score fits in 64 bits.
LARGEST = 2.0 ** 56
EXACT = 1 << 24
WIDTH = 4096


# ---------------------------------------------------------------- exact products

def moduli(width: int, largest: float) -> list[int]:
    """Primes, greatest first, whose residues multiply exactly over ``width`` terms and whose product tells scores up to ``largest`` apart."""
    half = math.isqrt((EXACT - 1) // max(1, min(width, WIDTH))) - 1
    chosen, product = [], 1
    for p in range(2 * half + 1, 2, -1):
        if product > 2 * largest + 2:
            break
        if all(p % d for d in range(2, math.isqrt(p) + 1)):
            chosen.append(p)
            product *= p
    return chosen


def centred(values: np.ndarray, p: int) -> np.ndarray:
    """Residues of whole numbers between -(p-1)/2 and (p-1)/2."""
    rest = np.fmod(values, p)
    half = (p - 1) // 2
    return rest - p * (rest > half) + p * (rest < -half)


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(matrix, p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed inner products of all rows of ``left`` with all rows of ``right``, both given by their residues."""
    digits, total, unit = [], np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for k, p in enumerate(primes):
        found = np.zeros(total.shape, np.float32)
        for at in range(0, left[k].shape[1], WIDTH):
            found = centred(found + left[k][:, at:at + WIDTH] @ right[k][:, at:at + WIDTH].T, p)
        # The next digit in mixed radix: what the digits so far leave of this residue, over their unit.
        digit = found.astype(np.int64)
        for q, earlier in zip(primes, digits):
            digit = (digit - earlier) * pow(q, -1, p) % p
        digit -= p * (digit > p // 2)
        digits.append(digit)
        total += digit * np.int64((unit + 2 ** 63) % 2 ** 64 - 2 ** 63)
        unit *= p
    return total


# ---------------------------------------------------------------- groups and cells

def taking_part(vectors: DataFrame, scale: float, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, vector) with components floor(scale * x) as double."""
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < 2.0 ** 28))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(sound)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("vector"))
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return one.withColumn("square", square).where(F.col("square") <= LARGEST)


def cells(anchors: DataFrame, rows: DataFrame, groups: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """Apply ``search`` to every pair of an anchor group and a row group of equal vector length.

    ``groups`` are the numbers of both. A row travels once for each anchor group, an anchor once
    for each row group.
    """
    def dealt(side: DataFrame, own: str, many: int, other: str, others: int) -> DataFrame:
        return (side.withColumn("width", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(many)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    keys = ["width", "a", "r"]
    left = dealt(anchors, "a", groups[0], "r", groups[1]).groupBy(*keys)
    right = dealt(rows, "r", groups[1], "a", groups[0]).groupBy(*keys)
    return left.cogroup(right).applyInArrow(search, schema)


def matrix_of(group: pa.Table) -> np.ndarray:
    return group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)


def opened(left: pa.Table, right: pa.Table, primes: list[int]) -> tuple:
    """Ids, label numbers and residues of the anchors, then of the rows in order of their ids."""
    right = right.sort_by("id")
    labels = np.unique(np.concatenate([left["label"].to_numpy(), right["label"].to_numpy()]), return_inverse=True)[1]
    return (left["id"].to_numpy(), labels[:len(left)], residues(matrix_of(left), primes),
            right["id"].to_numpy(), labels[len(left):], residues(matrix_of(right), primes))


def in_tiles(anchors: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    """The anchors in runs whose scores with ``rows`` rows fit in a tile."""
    step = max(1, TILE // max(1, rows))
    return (anchors[at:at + step] for at in range(0, len(anchors), step))


def best_of_label(primes: list[int], k: int) -> Callable:
    """Search of a cell for the ``k`` highest scores of each anchor with other rows of its label."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            own, own_labels, a, ids, labels, r = opened(left, right, primes)
            for label in np.unique(own_labels):
                same = np.flatnonzero(labels == label)
                for some in in_tiles(np.flatnonzero(own_labels == label), len(same)):
                    scores = exact_scores([m[some] for m in a], [m[same] for m in r], primes)
                    other = own[some][:, None] != ids[same]
                    order = np.argsort(np.where(other, -scores, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :k]
                    real = np.take_along_axis(other, order, 1)
                    out.append((np.broadcast_to(own[some][:, None], order.shape)[real], ids[same][order][real],
                                np.take_along_axis(scores, order, 1)[real]))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor_id", "positive_id", "positive_score"])
    return search


def best_in_windows(primes: list[int], k: int, low: int, high: int) -> Callable:
    """Search of a cell for the ``k`` best rows of other labels in the window of each positive."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 5]
        if len(left) and len(right):
            own, own_labels, a, ids, labels, r = opened(left, right, primes)
            positives = left["positives"].to_pylist()
            for some in in_tiles(np.arange(len(left)), len(right)):
                scores = exact_scores([m[some] for m in a], r, primes)
                for i, row in zip(some.tolist(), scores):
                    others = np.flatnonzero(labels != own_labels[i])
                    order = others[np.argsort(-row[others], kind="stable")]
                    ranked = -row[order]
                    score = np.array([p["positive_score"] for p in positives[i]], np.int64)
                    # 100 * s is at least low * p and at most high * p, in whole numbers.
                    begin = np.searchsorted(ranked, -(high * score // 100), "left")
                    end = np.searchsorted(ranked, low * score // -100, "right")
                    for p, b, e in zip(positives[i], begin.tolist(), end.tolist()):
                        chosen = order[b:min(e, b + k)]
                        out.append((np.full(len(chosen), own[i]), np.full(len(chosen), p["positive_id"]), ids[chosen],
                                    np.full(len(chosen), p["positive_score"]), row[chosen]))
        return pa.table([np.concatenate(c) for c in zip(*out)],
                        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])
    return search


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: float = 256.0, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest allowed negatives of every anchor and positive.

    ``is_anchor`` is a condition on ``id``. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores. For each, the result holds the first ``negatives`` rows
    of other labels whose score is between ``window`` per cent of the positive's. Ties go to the
    smaller id. A positive score below zero leaves no such row. Columns: anchor_id, positive_id,
    rank from 1, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a null or non-finite component take no part, nor do
    vectors with a scaled component of 2**28 or a squared length above 2**56. Of rows that repeat an
    id the one with the smallest label and vector counts. Only vectors of equal length are compared.
    """
    rows = written(taking_part(vectors, scale, id_col, vector_col, label_col))
    total, anchors, width, largest = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("vector")), F.max("square")).first()
    primes = moduli(width or 1, largest or 0.0)
    # Groups of a fixed expected size, smaller for long vectors, so a task's memory doesn't depend on the tables.
    groups = tuple(max(1, -(-n // min(most, max(1, GROUP_NUMBERS // max(width or 1, 1)))))
                   for n, most in ((anchors, ANCHOR_GROUP), (total, ROW_GROUP)))
    rows = rows.select("id", "label", "vector")
    chosen = rows.where(is_anchor)

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = cells(chosen, rows, groups, best_of_label(primes, positives), "anchor_id long, positive_id long, positive_score long")
    near = (first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    far = cells(written(chosen.join(near, "id")), rows, groups, best_in_windows(primes, negatives, *window),
                "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
