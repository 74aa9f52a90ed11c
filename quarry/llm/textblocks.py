"""Whole texts as flat byte arrays, so numpy can treat many documents at once.

A *block* is a run of neighbouring rows of an Arrow batch whose texts are laid
end to end in one ``uint8`` array. A text is never cut: a very long one makes a
block of its own. Null texts count as empty. Words are runs of bytes other than
space, tab, newline, vertical tab, form feed and carriage return.

Word hashes are 64-bit polynomial sums over randomised byte values with a final
mix. Equal words hash alike in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_VALUE = BYTE_VALUE[LOWER]

_powers = [np.ones(1, _U), np.ones(1, _U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(size, _U(base))
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Block(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so few texts are unpacked into Python objects at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``limit`` bytes of whole texts."""
    if not len(column):
        return
    texts = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Block(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUE) -> np.ndarray:
    """Running polynomial sums; entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span, equal wherever the same bytes stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


class Words(NamedTuple):
    """Word spans of a block; document i owns words ``first[i]`` to ``first[i + 1] - 1``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(block: Block) -> Words:
    inside = ~IS_SPACE[block.data]
    edge = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    before[edge] = False
    after[edge - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, block.offsets))


def word_hashes(block: Block, words: Words, lower: bool = True) -> np.ndarray:
    """One 64-bit hash for each word; ``lower`` folds A-Z to a-z first."""
    sums = prefix_hashes(block.data, LOWER_VALUE if lower else BYTE_VALUE)
    return span_hashes(sums, words.start, words.end)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring hashes, in order."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.zeros(0, _U)
    total = np.zeros(count, _U)
    for k in range(length):
        total = (total + hashes[k:k + count]) * _U(BASE)
    return mix(total)
