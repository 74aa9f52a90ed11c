"""Pack documents into training sequences of several permitted lengths.

A document's length is its number of byte-level BPE tokens plus one end mark, so even
an empty or null text takes a place. Documents longer than the longest sequence are cut
into parts. Parts are placed by best fit, the longest first: each goes into the open sequence
that it leaves with the least room. If it fits nowhere, a new sequence is opened. Its length is
the permitted one that would cost least for each token held, if it were filled with the longest
parts still to be placed. In the end every sequence shrinks to the shortest permitted
length that holds its parts.

Every task packs the rows it reads, so nothing is shuffled, and only lengths are
held in memory, for at most ``GROUP`` parts at a time. Equal input splits give equal
sequences. No document is dropped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.byte_bpe import count_tokens
from quarry.llm.textblocks import in_slices

LENGTHS = (512, 1024, 2048, 4096)
GROUP = 500_000
#: Tokens that starting one more sequence costs, whatever its length.
OPENING_COST = 16


def filled(size: int, lengths: list[int], counts: list[int]) -> int:
    """Tokens that a sequence of ``size`` holds when filled with the longest parts that fit.

    ``lengths`` ascend; ``counts`` has the number of parts left of each length.
    """
    free, at = size, len(lengths)
    while at and free:
        at = bisect_right(lengths, free, 0, at)
        if at:
            at -= 1
            free -= min(counts[lengths[at]], free // lengths[at]) * lengths[at]
    return size - free


def pack(lengths: np.ndarray, sizes: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Returns each part's sequence and offset in it, and each sequence's size."""
    sizes = sorted(sizes)
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.bincount(lengths, minlength=sizes[-1] + 1).tolist()
    left = np.unique(lengths).tolist()
    used: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    rooms = 0  # bit r is set while a sequence with room for r more tokens is open
    for part in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[part])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((s for s in sizes if s >= length), key=lambda s: ((s + OPENING_COST) / filled(s, left, counts), s))
            sequence = len(used)
            used.append(0)
        place[part], offset[part] = sequence, used[sequence]
        used[sequence] += length
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
        counts[length] -= 1
        if not counts[length]:
            left.pop()
    return place, offset, np.array(sizes)[np.searchsorted(sizes, used)]


def pack_documents(docs: DataFrame, ranks_path: str, sizes: Sequence[int] = LENGTHS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row for each part of a document, in tokens of the vocabulary in the file ``ranks_path``.

    Columns: id; ``part`` from 0 and ``first_token`` in the document; ``n_tokens``;
    ``sequence_id``, ``sequence_length`` and ``position``, its offset in the sequence.
    """
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, part int, first_token bigint, n_tokens bigint, "
              "sequence_id bigint, sequence_length int, position bigint")
    longest = max(sizes)
    counter = count_tokens(docs.sparkSession, ranks_path)

    def flush(ids: list[pa.Array], tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        total = np.concatenate(tokens)
        parts = -(-total // longest)
        row = np.repeat(np.arange(len(total)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        length = np.minimum(total[row] - part * longest, longest)
        place, offset, held = pack(length, sizes)
        columns = [pa.concat_arrays(ids).take(pa.array(row)), pa.array(part.astype(np.int32)), pa.array(part * longest),
                   pa.array(length), pa.array(place + first), pa.array(held[place].astype(np.int32)), pa.array(offset)]
        names = ["id", "part", "first_token", "n_tokens", "sequence_id", "sequence_length", "position"]
        return pa.RecordBatch.from_arrays(columns, names), first + len(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        ids: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        count = counter()
        for batch in in_slices(batches):
            ids.append(batch.column(0).take(pa.array(range(len(batch)))))  # a copy, which doesn't hold on to the texts
            tokens.append(count(batch.column(1).to_pylist()) + 1)
            if sum(map(len, ids)) >= GROUP:
                packed, first = flush(ids, tokens, first)
                yield packed
                ids, tokens = [], []
        if ids:
            yield flush(ids, tokens, first)[0]

    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
