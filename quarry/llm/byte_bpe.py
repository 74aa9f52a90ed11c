"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is split by the vocabulary's pattern and each piece is encoded alone. The
bytes of a piece are the leaves of a segment tree: a leaf holds the rank of the
pair that starts there, and each inner node the leftmost minimum below it. The
root names the next merge. A merge changes the pairs of at most three live
positions, each a walk from one leaf to the root.

Short pieces run side by side: one numpy row is one tree, and every step merges
once in all of them. Long pieces use one tree each. A task keeps the ids of the
pieces it has met, up to a fixed number, as pieces repeat.

Null texts count as empty: no ids, no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Contractions, then words, numbers, other signs (each with at most one space before), then white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                      r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
#: The same split for texts below U+0250, with letters, numbers and white space listed; it runs about four times as fast.
_LETTERS, _NUMBERS, _SPACES = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN = re.compile("[\0-\u024f]*")
SPLIT_LATIN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                         f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
NO_PAIR = 1 << 30
SHORT = 32
KEPT_PIECES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Ranks prepared for lookups of neighbouring token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()] + [NO_PAIR], np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        fits = self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] == keys
        return self.pair_ranks[np.where(fits, at, len(self.pair_keys))]

    def encode_long(self, piece: bytes) -> list[int]:
        """One piece of any length with one segment tree; n bytes take O(n log n)."""
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # rank * size + position: the smallest value is the leftmost pair of the least rank
        none = NO_PAIR * size
        tree = [none] * (2 * size)
        pairs = self.pairs
        for i in range(n - 1):
            rank = pairs.get(ids[i] << 32 | ids[i + 1])
            if rank is not None:
                tree[size + i] = rank * size + i
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int) -> None:
            j = after[i]
            rank = pairs.get(ids[i] << 32 | ids[j]) if j < n and ids[i] >= 0 else None
            node = size + i
            tree[node] = none if rank is None else rank * size + i
            while node > 1:
                node >>= 1
                best = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == best:
                    break
                tree[node] = best

        while tree[1] < none:
            rank, i = divmod(tree[1], size)
            gone = after[i]
            ids[i], ids[gone] = rank, -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone)
            put(i)
            if before[i] >= 0:
                put(before[i])
        return [x for x in ids if x >= 0]

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """Many pieces of at most ``SHORT`` bytes, one tree in each row of a flat array."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        size = 1 << int(max(lengths.max() - 1, 1)).bit_length()
        flat = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8)
        place = np.tile(np.arange(size), len(pieces))
        end = np.repeat(lengths, size)
        ids = np.where(place < end, self.byte_ids[flat], -1)
        after, before = place + 1, place - 1
        none = NO_PAIR * size
        tree = np.full((len(pieces), 2 * size), none, np.int64)
        first = np.flatnonzero(place + 1 < end)
        leaves = tree[:, size:].reshape(-1).copy()
        leaves[first] = self.pair_rank(ids[first], ids[first + 1]) * size + place[first]
        tree[:, size:] = np.minimum(leaves, none).reshape(-1, size)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        tree = tree.reshape(-1)

        rows = np.flatnonzero(tree[1::2 * size] < none)
        while len(rows):
            text, root = rows * size, rows * 2 * size
            rank, i = np.divmod(tree[root + 1], size)
            gone = after[text + i]
            follows = after[text + gone]
            ids[text + i], ids[text + gone] = rank, -1
            after[text + i] = follows
            more = follows < lengths[rows]
            before[(text + follows)[more]] = i[more]
            left = before[text + i]
            # New pairs start at i and at the live neighbour before it; none starts at the byte that is gone.
            at = np.concatenate([np.flatnonzero(more), np.flatnonzero(left >= 0)])
            start = np.concatenate([i[more], left[left >= 0]])
            value = np.concatenate([np.full(2 * len(rows), none), np.minimum(
                self.pair_rank(ids[text[at] + start], ids[text[at] + after[text[at] + start]]) * size + start, none)])
            base = np.concatenate([root, root, root[at]])
            node = np.concatenate([gone, i, start]) + size
            tree[base + node] = value
            while node[0] > 1:
                node >>= 1
                tree[base + node] = np.minimum(tree[base + 2 * node], tree[base + 2 * node + 1])
            rows = rows[tree[root + 1] < none]
        kept = ids >= 0
        stops = (np.cumsum(kept)[size - 1::size] * 4).tolist()
        data = ids[kept].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *stops], stops)]


def split_text(text: str | None) -> list[str]:
    """The pieces of a text in order; joined, they are the text."""
    return (SPLIT_LATIN if LATIN.fullmatch(text or "") else SPLIT).findall(text or "")


class PieceCache(dict):
    """Ids of each piece as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are new; forget the old ones when too many are kept."""
        new = pieces.difference(self)
        if len(self) + len(new) > KEPT_PIECES:
            self.clear()
            new = pieces
        groups: dict[int, list[str]] = {}
        for piece in new:
            data = piece.encode()
            rank = self.vocabulary.ranks.get(data)
            if rank is not None:
                self[piece] = rank.to_bytes(4, "little")
            elif len(data) > SHORT:
                self[piece] = np.array(self.vocabulary.encode_long(data), "<u4").tobytes()
            else:
                groups.setdefault((len(data) - 1).bit_length(), []).append(piece)
        for group in groups.values():
            for at in range(0, len(group), 3_000):
                some = group[at:at + 3_000]
                self.update(zip(some, self.vocabulary.encode_short([p.encode() for p in some])))


def encode_texts(texts: list[str | None], cache: PieceCache) -> Iterator[bytes]:
    """Ids of each text in turn. Texts are taken about half a million characters at a time."""
    at = 0
    while at < len(texts):
        stop, chars = at, 0
        while stop < len(texts) and (stop == at or chars < 500_000):
            chars += len(texts[stop] or "")
            stop += 1
        split = [split_text(text) for text in texts[at:stop]]
        cache.learn(set().union(*split))
        for pieces in split:
            yield b"".join(map(cache.__getitem__, pieces))
        at = stop


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that a sequence of little-endian 32-bit ids stands for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(docs: DataFrame, ranks_path: str):
    """A function for tasks that returns the cache of this Python worker's task."""
    held = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # as large as the vocabulary file
    return lambda: PieceCache(Vocabulary(held.value))


def count_tokens(spark: SparkSession, ranks_path: str) -> Callable[[], Callable[[list[str | None]], np.ndarray]]:
    """For tasks: makes a function that returns the number of tokens of each text."""
    held = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def make() -> Callable[[list[str | None]], np.ndarray]:
        cache = PieceCache(Vocabulary(held.value))
        return lambda texts: np.fromiter((len(ids) // 4 for ids in encode_texts(texts, cache)), np.int64, len(texts))

    return make


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id and ``token_ids``, an array of int."""
    make, kind = _encoder(docs, ranks_path), docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = make()
        for batch in batches:
            ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in encode_texts(batch.column(1).to_pylist(), cache)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "token_ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row for each document: its id and the decoded ``data`` as binary; null ids give no bytes."""
    held = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in held.value.items()}
        for batch in batches:
            data = [b"".join(map(tokens.__getitem__, ids or ())) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["id", "data"])

    return encoded.select(id_col, ids_col).mapInArrow(run, f"id {kind}, data binary").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and checksums of the ids and of the bytes they decode to, for each document."""
    make, kind = _encoder(docs, ranks_path), docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = make()
        tokens = cache.vocabulary.tokens
        for batch in batches:
            counts, ids_sums, data_sums = [], [], []
            for ids in encode_texts(batch.column(1).to_pylist(), cache):
                counts.append(len(ids) // 4)
                ids_sums.append(hashlib.sha256(ids).hexdigest())
                data_sums.append(hashlib.sha256(decode_ids(ids, tokens)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()),
                 pa.array(data_sums, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
