"""Count tables of fixed size that every task fills and Spark adds up."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def packed(counts: np.ndarray) -> pa.RecordBatch:
    """One row that carries a task's counts, compressed, as most are small."""
    return pa.RecordBatch.from_arrays([pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())], ["counts"])


def summed(rows: DataFrame, size: int, fan_in: int = 16) -> np.ndarray:
    """Sum of all ``packed`` rows, added in a tree of tasks. The driver gets one compressed table."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
        yield packed(total)

    tasks = rows.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // fan_in)
        rows = rows.repartition(tasks).mapInArrow(add, "counts binary")
    found = rows.first()
    return np.frombuffer(zlib.decompress(found[0]), np.int64) if found else np.zeros(size, np.int64)
