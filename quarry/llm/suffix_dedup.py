"""Remove passages that occurred before: every byte inside a string of 100 bytes that also starts earlier.

"Earlier" means in a document with a smaller id, or further ahead in the same one.
Strings are judged on the input, so the first occurrence always stays. The search is
exact and never compares documents pairwise:

1. Each 100-byte window is anchored at the gram inside it with the least hash, so equal
   windows have equal anchors. Neighbouring windows with one anchor form a segment.
2. Segments meet by anchor. Of equal segments all but the first are repeats. Anchors seen
   in one segment only are done. What remains are different segments around one anchor.
3. Only the text of those is gathered, by anchor, into shards. Every shard sorts its
   suffixes by Larsson-Sadakane refinement and measures common prefixes by Kasai's
   method; suffixes that share 100 bytes are copies of one window.
4. An anchor with very many segments is dealt over several shards. They write their
   windows in sorted order, cut into ranges, and each range is merged by binary search.

Null texts are empty. Rows with a null id keep their text and are not compared with
others. Rows that repeat an id count as one document: they lose the same byte spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.joins import free_name, join_counted, written
from quarry.llm.textblocks import Block, in_slices, mix, prefix_hashes, span_hashes, text_blocks
from quarry.session import materialize

WINDOW, GRAM = 100, 24
#: A shard takes whole anchors up to the first size, and no anchor brings more than so many segments.
SHARD_BYTES = 1 << 18
SHARD_SEGMENTS = 2_000
MARKED_SEGMENTS = 100_000
_U = np.uint64
_PLACE = _U((1 << 28) - 1)


def segments(block: Block) -> tuple[np.ndarray, ...]:
    """(document, start in it, number of windows, anchor hash, segment hash) of all segments of a block."""
    data, offsets = block.data, block.offsets
    windows = len(data) - WINDOW + 1
    if windows < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, _U, _U))
    sums = prefix_hashes(data)
    grams = span_hashes(sums, np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
    # The position fills the low bits, so the least value is the leftmost of equal grams.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=_U)
    width, wanted = 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.zeros(windows + 1, np.int64)
    long = np.diff(offsets) >= WINDOW
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - WINDOW + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    begins = valid.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    ends = valid.copy()
    ends[:-1] &= (anchor[1:] != anchor[:-1]) | ~valid[1:]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    document = np.searchsorted(offsets, start, "right") - 1
    return (document, start - offsets[document], stop - start, grams[anchor[start]],
            span_hashes(sums, start, stop + WINDOW - 1))


def anchored(texts: DataFrame) -> DataFrame:
    """(anchor, segment, id, span, repeat) of all segments in ``texts`` (id, text).

    ``span`` is start * 128 + windows. Repeats among neighbouring blocks are marked at once
    and sent on under scattered anchors, so a common passage does not gather in one place.
    """
    def marked(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, start, windows, anchor, segment = map(np.concatenate, zip(*parts))
        span = start * 128 + windows
        order = np.lexsort((start, ids, segment))
        ids, span, anchor, segment = ids[order], span[order], anchor[order], segment[order]
        repeat = np.zeros(len(ids), bool)
        repeat[1:] = segment[1:] == segment[:-1]
        head = np.maximum.accumulate(np.where(repeat, 0, np.arange(len(ids))))
        repeat &= (ids != ids[head]) | (span != span[head])
        anchor = np.where(repeat, mix(ids.astype(_U) * _U(0x9E3779B97F4A7C15) + span.astype(_U)), anchor)
        return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)),
                                           pa.array(ids), pa.array(span), pa.array(repeat)],
                                          ["anchor", "segment", "id", "span", "repeat"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                document, *rest = segments(block)
                parts.append((ids[document + block.first], *rest))
                held += len(document)
                if held >= MARKED_SEGMENTS:
                    yield marked(parts)
                    parts, held = [], 0
        if parts:
            yield marked(parts)

    return texts.mapInArrow(run, "anchor bigint, segment bigint, id bigint, span bigint, repeat boolean")


def settle(found: DataFrame) -> DataFrame:
    """(anchor, id, span, repeat): the repeats, and with repeat = false the segments that need their text compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last segment's first row and whether its anchor had another before; then the last row's anchor state
        for batch in batches:
            if not len(batch):
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                rows = [np.concatenate([h, r]) for h, r in zip(held[0], rows)]
            anchor, segment, ids, span, repeat = rows
            new = np.ones(len(ids), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1])
            first = np.flatnonzero(new)
            head = first[np.cumsum(new) - 1]
            again = repeat | (~new & ((ids != ids[head]) | (span != span[head])))
            if held is not None:
                again[0] = False  # told before, if it was one
            shared = np.zeros(len(first), bool)
            same = anchor[first[1:]] == anchor[first[:-1]]
            shared[1:] |= same
            shared[:-1] |= same
            if held is not None:
                shared[0] |= held[1]
            open_ = np.zeros(len(ids), bool)
            open_[first[:-1]] = shared[:-1] & ~repeat[first[:-1]]
            tell = again | open_
            last = first[-1]
            held = ([r[last:last + 1] for r in rows], bool(shared[-1]))
            yield pa.RecordBatch.from_arrays([pa.array(anchor[tell]), pa.array(ids[tell]), pa.array(span[tell]),
                                              pa.array(again[tell])], ["anchor", "id", "span", "repeat"])
        if held is not None and held[1] and not held[0][4][0]:
            anchor, _, ids, span, _ = held[0]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids), pa.array(span), pa.array([False])],
                                             ["anchor", "id", "span", "repeat"])

    return (found.repartition("anchor").sortWithinPartitions("anchor", "segment", "id", "span")
            .mapInArrow(run, "anchor bigint, id bigint, span bigint, repeat boolean"))


def suffix_array(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All suffixes in order, equal ones by position; ``end`` is where each position's text stops.

    Larsson-Sadakane: a suffix's rank is the place where its group begins. Each round
    doubles the compared length by sorting every unfinished group by the rank that
    stands that far ahead. Finished suffixes are never touched again.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(4, np.int64)])
    place = np.arange(n)
    key = np.zeros(n, np.int64)
    for k in range(4):
        key = key * 257 + np.where(place + k < end, padded[k:n + k], 0)
    order = np.argsort(key, kind="stable")
    first = np.ones(n, bool)
    first[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, place, 0))
    length, longest = 4, int((end - place).max(initial=0))
    while length < longest:
        alone = first & np.append(first[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            break
        suffix = order[slots]
        ahead = suffix + length
        following = np.where(ahead < end[suffix], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[suffix] * (n + 1) + following
        by = np.argsort(key, kind="stable")
        order[slots], key = suffix[by], key[by]
        begins = np.ones(len(slots), bool)
        begins[1:] = key[1:] != key[:-1]
        first[slots] = begins
        rank[order[slots]] = np.maximum.accumulate(np.where(begins, slots, 0))
        length *= 2
    return order


def common_prefixes(data: np.ndarray, start: np.ndarray, end: np.ndarray, order: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """Length, up to ``most``, that each suffix shares with the one before it in ``order``.

    Kasai's method: moving one byte on loses at most one byte of the match. All texts
    (from ``start`` to ``end``) are walked side by side.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    stop = np.repeat(end, end - start)
    shared = np.zeros(len(data), np.int64)
    at, last, match = start.copy(), end, np.zeros(len(start), np.int64)
    while len(at):
        other = before[at]
        left, right = at + match, other + match
        more = (other >= 0) & (match < most) & (left < last)
        more &= right < stop[other]
        more[more] = data[left[more]] == data[right[more]]
        done = ~more
        shared[at[done]] = match[done]
        match = np.where(more, match + 1, np.maximum(match - 1, 0))
        at = at + done
        alive = at < last
        if not alive.all():
            at, last, match = at[alive], last[alive], match[alive]
    return shared


def later_windows(texts: list[bytes], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All windows of a shard's segments as (segment, offset, is a repeat of an earlier one here)."""
    lengths = np.array([len(t) for t in texts])
    end = np.cumsum(lengths)
    start = end - lengths
    data = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(data, np.repeat(end, lengths))
    group = np.cumsum(common_prefixes(data, start, end, order)[order] < WINDOW)
    owner = np.repeat(np.arange(len(texts)), lengths)[order]
    offset = order - start[owner]
    whole = offset + WINDOW <= lengths[owner]
    group, owner, offset = group[whole], owner[whole], offset[whole]
    position = starts[owner] + offset
    by = np.lexsort((position, ids[owner], group))
    group, owner, offset, position = group[by], owner[by], offset[by], position[by]
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    head = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
    return owner, offset, (ids[owner] != ids[owner[head]]) | (position != position[head])


def window_runs(ids: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
    """Join neighbouring window starts into rows (id, start, stop) of the bytes they cover."""
    order = np.lexsort((position, ids))
    ids, position = ids[order], position[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (position[1:] > position[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1 if len(first) else first
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(position[first]), pa.array(position[last] + WINDOW)],
                                      ["id", "start", "stop"])


def compare_segments(texts: DataFrame, open_: DataFrame) -> DataFrame:
    """(id, start, stop) of repeated bytes, from the text of different segments around one anchor."""
    parts = open_.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_SEGMENTS).alias("parts")).where("parts > 1")
    dealt = open_.join(parts, "anchor", "left").fillna(1, ["parts"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text, key, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                data = text.encode()
                for w in wanted:
                    start, windows = divmod(w["span"], 128)
                    rows.append((data[start:start + windows + WINDOW - 1], w["span"], key, w["anchor"], w["parts"]))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["piece", "span", "id", "anchor", "parts"])

    asked = materialize(dealt.groupBy("id").agg(F.collect_list(F.struct("span", "anchor", "parts")).alias("wanted")))
    pieces = (join_counted(texts, asked, "id", "inner").select("text", "id", "wanted")
              .mapInArrow(cut, "piece binary, span bigint, id bigint, anchor bigint, parts bigint"))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take whole anchors until a shard is full. Windows of dealt anchors are also written out to be merged."""
        kept: list[tuple] = []
        size = 0

        def search() -> Iterator[pa.RecordBatch]:
            texts, spans, ids, anchors, parts = zip(*kept)
            ids, starts, parts = np.array(ids), np.array(spans) >> 7, np.array(parts)
            owner, offset, later = later_windows(list(texts), ids, starts)
            runs = window_runs(ids[owner[later]], (starts[owner] + offset)[later])
            nothing = lambda kind: pa.nulls(len(runs), kind)
            yield pa.RecordBatch.from_arrays([*runs.columns, *map(nothing, (pa.int64(), pa.int64(), pa.binary()))], NAMES)
            for anchor in {a for a, p in zip(anchors, parts) if p > 1}:
                mine = ~later & (np.array(anchors)[owner] == anchor)
                whose, where = owner[mine], offset[mine]
                data = b"".join(texts)
                base = np.cumsum([0, *map(len, texts)])[whose] + where
                hashes = span_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), base, base + WINDOW)
                ranges = (hashes >> _U(32)).astype(np.int64) * int(parts[whose[0]]) >> 32
                table = np.stack([hashes.view(np.int64), ids[whose], starts[whose] + where])
                for number in np.unique(ranges).tolist():
                    some = table[:, ranges == number]
                    some = some[:, np.argsort(some[0].view(_U))]
                    yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([anchor]),
                                                      pa.array([number]), pa.array([some.tobytes()], pa.binary())], NAMES)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SHARD_BYTES and row[3] != kept[-1][3]:
                    yield from search()
                    kept, size = [], 0
                kept.append(row)
                size += len(row[0])
        if kept:
            yield from search()

    NAMES = ["id", "start", "stop", "anchor", "range", "windows"]
    part = F.pmod(F.hash("id", "span"), "parts")
    searched = materialize(pieces.withColumn("part", part).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
                           .drop("part").mapInArrow(shard, "id bigint, start bigint, stop bigint, anchor bigint, range bigint, windows binary"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find each shard's windows in the merged, sorted windows of all shards of a range."""
        place, tables = None, []

        def search() -> pa.RecordBatch:
            every = np.hstack(tables)
            every = every[:, np.lexsort((every[2], every[1], every[0].view(_U)))]
            hashes, first = np.unique(every[0].view(_U), return_index=True)
            later = []
            for table in tables:
                earliest = every[:, first[np.searchsorted(hashes, table[0].view(_U))]]
                later.append(table[1:, (table[1] != earliest[1]) | (table[2] != earliest[2])])
            return window_runs(*np.hstack(later))

        for batch in batches:
            for anchor, number, data in zip(*(column.to_pylist() for column in batch.columns)):
                if (anchor, number) != place and tables:
                    yield search()
                    tables = []
                place = (anchor, number)
                tables.append(np.frombuffer(data, np.int64).reshape(3, -1))
        if tables:
            yield search()

    merged = (searched.where("windows is not null").select("anchor", "range", "windows").repartition("anchor", "range")
              .sortWithinPartitions("anchor", "range").mapInArrow(merge, "id bigint, start bigint, stop bigint"))
    return searched.where("windows is null").select("id", "start", "stop").union(merged)


def join_runs(runs: DataFrame) -> DataFrame:
    """Maximal removed spans: (id, spans) with an array of (start, stop) for each document that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, start, stop = None, 0, 0
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] == now and row[1] <= stop:
                    stop = max(stop, row[2])
                    continue
                if now is not None:
                    done.append((now, start, stop))
                now, start, stop = row
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)], ["id", "start", "stop"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (now, start, stop)], ["id", "start", "stop"])

    joined = runs.repartition("id").sortWithinPartitions("id", "start").mapInArrow(run, "id bigint, start bigint, stop bigint")
    return joined.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): the byte spans to remove from each document that repeats an earlier passage."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    settled = written(settle(anchored(texts)))
    repeats = settled.where("repeat").select("id", F.shiftright("span", 7).alias("start"), (
        F.shiftright("span", 7) + F.col("span").bitwiseAND(127) + (WINDOW - 1)).alias("stop"))
    compared = compare_segments(texts, settled.where("not repeat").select("id", "anchor", "span"))
    return materialize(join_runs(repeats.union(compared)))


def cut_spans(data: bytes, spans: list[dict] | None) -> bytes:
    """What is left of ``data`` without ``spans``."""
    parts, at = [], 0
    for span in spans or ():
        parts.append(data[at:span["start"]])
        at = span["stop"]
    return b"".join([*parts, data[at:]])


def _apply(docs: DataFrame, id_col: str, text_col: str, schema: str, make: Callable) -> DataFrame:
    """Give ``make`` each batch of docs with its removed spans as the last column."""
    key, removed = free_name(docs, "removed_from"), free_name(docs, "removed_spans")
    spans = repeated_spans(docs, id_col, text_col).withColumnsRenamed({"id": key, "spans": removed})
    joined = join_counted(docs, spans, F.col(id_col).cast("long") == F.col(key), "left").drop(key)
    return joined.mapInArrow(make, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, without the repeated bytes. Characters cut in half at an edge go too."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [cut_spans(text.encode(), spans).decode(errors="ignore") if spans else text
                     for text, spans in zip(batch.column(place).to_pylist(), batch.column(len(batch.columns) - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return _apply(docs, id_col, text_col, docs.schema, run)


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_removed, n_spans, and a checksum of the bytes that stay."""
    docs = docs.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                left = cut_spans(data, spans)
                rows.append((len(data), len(data) - len(left), len(spans or ()), hashlib.sha256(left).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, "
              "kept_sha256 string")
    return _apply(docs, id_col, text_col, schema, run).withColumnRenamed("id", id_col)
