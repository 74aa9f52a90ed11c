"""Exact top-k inner-product search with a ball tree in every shard.

Vectors are quantised to integers and dealt into shards. Each shard gets a ball tree,
built once and stored with it: its rows are halved again and again along the direction in
which they spread most, and every node keeps the centre and radius of its rows. None of them
scores above ``q . centre + |q| * radius``. A task takes blocks of queries through its shards.
It descends from the root, nodes with the highest bound first, and leaves out whole branches
that can't reach the k-th best score found so far, which it carries from shard to shard. The
best of all tasks are merged at the end.

An id stands for one vector: of rows that repeat an id the smallest vector counts. A
row with a null id, a null vector, or a null or non-finite component takes no part.
Only vectors of equal length are compared. Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 1024, 128


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(id, vector) with components floor(scale * x) as double, of the rows that take part."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector_col).alias("vector"))
            .select("id", F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector")))


def ball_tree(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which the tree holds the rows, and its nodes, the root first.

    ``spans`` has each node's first row, end, and two children (0 in a leaf); ``balls`` its centre, then its radius.
    """
    order, spans, balls = np.arange(len(matrix)), [], []

    def grow(first: int, end: int) -> int:
        node, held = len(spans), matrix[order[first:end]]
        centre = held.mean(0)
        away = np.linalg.norm(held - centre, axis=1)
        spans.append([first, end, 0, 0])
        balls.append(np.append(centre, away.max()))
        if end - first > LEAF_ROWS:
            far = held[away.argmax()]
            axis = held[np.linalg.norm(held - far, axis=1).argmax()] - far
            order[first:end] = order[first:end][np.argsort(held @ axis, kind="stable")]
            middle = (first + end) // 2
            spans[node][2:] = grow(first, middle), grow(middle, end)
        return node

    grow(0, len(matrix))
    return order, np.array(spans, np.int64), np.array(balls)


def with_trees(shards: DataFrame) -> DataFrame:
    """The shards with their rows in the order of their tree, and its nodes in ``spans`` and ``balls``."""
    names = ["shard", "width", "ids", "data", "spans", "balls"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                width = batch.column(1)[i].as_py()
                ids, data = (np.frombuffer(batch.column(c)[i].as_py(), kind) for c, kind in ((2, np.int64), (3, np.float64)))
                matrix = data.reshape(len(ids), width)
                order, spans, balls = ball_tree(matrix)
                parts = [pa.array([part.tobytes()], pa.binary()) for part in (ids[order], matrix[order], spans, balls)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), *parts], names)

    return shards.select(*names[:4]).mapInArrow(run, "shard bigint, width int, ids binary, data binary, spans binary, balls binary")


def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Gather vectors of equal length into rows (name, width, ids, data) of at most ``size`` vectors.

    Rows are dealt by the hash of the id over as many groups as their count asks for.
    """
    groups = max(1, -(-rows.count() // (size // 2)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, vectors = waiting.pop(width)
            return pa.RecordBatch.from_arrays([
                pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                pa.array([np.array(vectors, np.float64).tobytes()], pa.binary())], ["width", "ids", "data"])

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, vectors = waiting.setdefault(len(vector), ([], []))
                ids.append(key)
                vectors.append(vector)
                if len(ids) == size:
                    yield row(len(vector))
        for width in list(waiting):
            yield row(width)

    packed = rows.repartition(groups, "id").mapInArrow(run, "width int, ids binary, data binary")
    return packed.withColumn(name, F.monotonically_increasing_id())


class Best:
    """The k best scores of each query so far, equal scores by smaller id."""

    def __init__(self, ids: bytes, data: bytes, width: int, k: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.queries = np.frombuffer(data, np.float64).reshape(-1, width)
        self.length = np.linalg.norm(self.queries, axis=1)
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def bounds(self, rows: np.ndarray, ball: np.ndarray) -> np.ndarray:
        """What no vector in ``ball`` exceeds with each query in ``rows``, with room for rounding."""
        length = self.length[rows]
        return self.queries[rows] @ ball[:-1] + length * (ball[-1] + 1e-9 * np.linalg.norm(ball[:-1])) + 1e-3

    def visit(self, ids: np.ndarray, matrix: np.ndarray, spans: np.ndarray, balls: np.ndarray) -> int:
        """Search one shard. Returns the number of nodes that were opened."""
        waiting: list[tuple[float, int, np.ndarray, np.ndarray]] = []

        def wait(node: int, rows: np.ndarray) -> None:
            bounds = self.bounds(rows, balls[node])
            heappush(waiting, (-bounds.max(), node, rows, bounds))

        wait(0, np.arange(len(self.ids)))
        opened = 0
        while waiting:
            _, node, rows, bounds = heappop(waiting)
            rows = rows[bounds >= self.scores[rows, -1]]
            if not len(rows):
                continue
            opened += 1
            first, end, *children = spans[node].tolist()
            if children[0]:
                for child in children:
                    wait(child, rows)
            else:
                self.merge(rows, ids[first:end], self.queries[rows] @ matrix[first:end].T)
        return opened

    def merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.ids[rows][:, None] == ids] = -np.inf
        better = (scores >= self.scores[rows, -1:]).any(1)
        rows, k = rows[better], self.scores.shape[1]
        scores = np.hstack([self.scores[rows], scores[better]])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.found[rows] = np.take_along_axis(found, order, 1)

    def rows(self) -> pa.RecordBatch:
        real = np.isfinite(self.scores)
        query = np.broadcast_to(self.ids[:, None], real.shape)[real]
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(self.found[real]),
                                           pa.array(self.scores[real].astype(np.int64))], ["query_id", "found", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 64.0, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row, the query itself left out.

    ``is_query`` is a condition on ``id``. Columns: query_id, rank from 1, the id column, score.
    """
    rows = materialize(quantised(vectors, id_col, vector_col, scale))
    shards = materialize(with_trees(blocks(rows, SHARD_ROWS, "shard")))
    queries = blocks(rows.where(is_query), QUERY_ROWS, "block").withColumnsRenamed({"ids": "query_ids", "data": "queries"})
    # Each query block meets each shard of its width once. Rows are blocks, so few of them carry all vectors.
    numbers = shards.groupBy("width").agg(F.collect_list("shard").alias("shards"))
    meetings = (queries.join(numbers, "width").select("block", "query_ids", "queries", F.explode("shards").alias("shard"))
                .join(shards, "shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, best = None, None
        for batch in batches:
            for i in range(len(batch)):
                block, query_ids, data, width, ids, shard, spans, balls = (batch.column(c)[i].as_py() for c in range(8))
                if block != now:
                    if best:
                        yield best.rows()
                    now, best = block, Best(query_ids, data, width, k)
                ids = np.frombuffer(ids, np.int64)
                best.visit(ids, np.frombuffer(shard, np.float64).reshape(len(ids), width),
                           np.frombuffer(spans, np.int64).reshape(-1, 4), np.frombuffer(balls, np.float64).reshape(-1, width + 1))
        if best:
            yield best.rows()

    found = (meetings.select("block", "query_ids", "queries", "width", "ids", "data", "spans", "balls").sortWithinPartitions("block")
             .mapInArrow(search, "query_id bigint, found bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_col), "score"))
