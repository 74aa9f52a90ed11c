"""Similarity join of documents on word shingles, exact for a Jaccard similarity of at least a given share.

A document's set holds its distinct shingles of a given number of words. ``Likeness``
says which sets are similar and derives all bounds from that. With a share of nine
tenths, a set can lack at most a tenth of its shingles in a similar one. Small and large
sets are joined in different ways:

* Small sets list all their subsets that lack no more shingles than that. Sets that
  share a subset and lack few enough shingles between them are similar. The smallest
  that list any lack none: they can be what a set with one shingle more holds.
* Large sets go through inverted lists. A set enters the lists of its rarest shingles,
  one more than it can lack; similar sets meet in at least one. The sets that meet are
  compared in full.

The boundary between the two is the one with the least expected cost, from the sizes
and shingle frequencies of the whole corpus.

The result is each document's component of linked documents, so no group is paired out.
Equal sets are one node. In every subset and list, members are first compared with the
member that has the fewest rarer shingles. Only members that remain apart from it are
then paired with others, and only where list positions leave similarity possible.

Texts without words have an empty set and no links. Texts with fewer words than a shingle
have one, the whole sequence. Rows with a null id are returned without a component and
take no part. Rows that repeat an id count as linked, each by the links of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import components
from quarry.llm.joins import free_name, join_counted, written
from quarry.llm.tables import packed, summed
from quarry.llm.textblocks import BASE, find_words, in_slices, mix, sequence_hashes, text_blocks, word_hashes
from quarry.session import materialize

CELL_BITS = 20
SKETCH_BITS = 1024
GROUP_ROWS = 5_000
_U = np.uint64


class Likeness(NamedTuple):
    """Sets of shingles of ``words`` words are similar if they share ``part / whole`` of their union."""

    words: int
    part: int
    whole: int

    @classmethod
    def of(cls, words: int, similarity: float) -> Likeness:
        share = Fraction(str(similarity))
        if words < 1 or not 0 < share < 1:
            raise ValueError("words must be at least 1 and similarity between 0 and 1")
        return cls(words, share.numerator, share.denominator)

    def lacking(self, size: int) -> int:
        """How many of ``size`` shingles a similar set can lack."""
        return size * (self.whole - self.part) // self.whole

    def boundaries(self) -> list[int]:
        """The largest sizes of sets that can lack none, one and two shingles."""
        return [-(-k * self.whole // (self.whole - self.part)) - 1 for k in (1, 2, 3)]

    def alike(self, common: int, size: int, other: int) -> bool:
        return self.whole * common >= self.part * (size + other - common)

    def compatible(self, n: str, lead: str, other_n: str, other_lead: str) -> str:
        """Whether sets whose first common shingle stands at these list positions can be similar."""
        both = self.whole + self.part
        return (f"{both} * least({n} - {lead}, {other_n} - {other_lead}) >= {self.part} * ({n} + {other_n}) "
                f"and {both} * ({lead} + {other_lead}) <= {self.whole - self.part} * ({n} + {other_n})")


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``length`` words."""
    for block in text_blocks(column):
        words = find_words(block)
        hashes = word_hashes(block, words)
        shingles = sequence_hashes(hashes, length)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if last - first >= length:
                yield np.unique(shingles[first:last - length + 1])
            elif last > first:
                yield mix(sequence_hashes(hashes[first:last], last - first) + _U(last - first))
            else:
                yield hashes[:0]


def count_shingles(docs: DataFrame, like: Likeness, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingle counts in hashed cells, and the number of sets of each size up to the last boundary."""
    cells, larger = 1 << CELL_BITS, like.boundaries()[-1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sizes = np.zeros(cells, np.int64), np.zeros(larger + 1, np.int64)
        for batch in in_slices(batches):
            sets = list(shingle_sets(batch.column(0), like.words))
            if sets:
                counts += np.bincount((np.concatenate(sets) >> _U(64 - CELL_BITS)).astype(np.int64), minlength=cells)
                sizes += np.bincount([min(len(s), larger) for s in sets], minlength=len(sizes))
        yield packed(np.concatenate([counts, sizes]))

    total = summed(docs.select(text_col).mapInArrow(run, "counts binary"), cells + larger + 1)
    return total[:cells], total[cells:]


def subset_count(size: int, lacking: int) -> int:
    """Number of subsets that lack at most ``lacking`` of ``size`` shingles."""
    return sum(comb(size, k) for k in range(lacking + 1))


def cheapest_boundary(counts: np.ndarray, sizes: np.ndarray, like: Likeness) -> int:
    """Largest size of a small set: subsets to write against members of the lists to scan.

    A member that is met may have to be compared in full, which costs about as much as
    writing one subset for every eight shingles.
    """
    scanned = float((counts.astype(np.float64) ** 2).sum() / max(counts.sum(), 1) - counts.mean())
    boundaries = like.boundaries()

    def cost(boundary: int) -> float:
        return sum(int(sizes[n]) * (subset_count(n, like.lacking(n)) if n <= boundary
                                    else (like.lacking(n) + 1) * max(scanned, 1.0) * (1 + n / 8))
                   for n in range(boundaries[0] + 1, boundaries[-1] + 1))

    return min(boundaries, key=cost)


def subset_hashes(shingles: np.ndarray, lacking: int) -> np.ndarray:
    """Hashes of the subsets that lack none, then one, then two shingles, up to ``lacking``."""
    values = mix(shingles + _U(BASE))
    total = values.sum(dtype=_U)
    kept = [np.array([total])]
    if lacking >= 1:
        kept.append(total - values)
    if lacking >= 2:
        left, right = np.triu_indices(len(shingles), 1)
        kept.append(total - values[left] - values[right])
    return mix(np.concatenate(kept))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A fixed bitmap in which every shingle flips one bit, as whole numbers of 64 bits."""
    odd = np.bincount((shingles & _U(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(_U)


def describe_sets(docs: DataFrame, counts: np.ndarray, boundary: int, like: Likeness, id_col: str, text_col: str) -> DataFrame:
    """(id, n, print_a, print_b, subsets, rarest, sketch): size, fingerprint and keys of each document's set.

    Only sets that enter lists have a sketch.
    """
    held = docs.sparkSession.sparkContext.broadcast(counts.astype(np.float32))  # fixed by CELL_BITS
    nothing, smallest = np.zeros(0, _U), like.boundaries()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            size, first, second, subsets, rarest, sketches = [], [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), like.words):
                n = len(shingles)
                size.append(n)
                first.append(mix(shingles).sum(dtype=_U))
                second.append(mix(shingles ^ _U(BASE)).sum(dtype=_U))
                subsets.append(subset_hashes(shingles, like.lacking(n)) if smallest <= n <= boundary else nothing)
                if like.whole * n >= like.part * (boundary + 1):
                    frequency = held.value[shingles >> _U(64 - CELL_BITS)]
                    rarest.append(shingles[np.argsort(frequency, kind="stable")[:like.lacking(n) + 1]])
                    sketches.append(sketch(shingles))
                else:
                    rarest.append(nothing)
                    sketches.append(nothing)
            if size:
                lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(k) for k in keys])]), pa.int32()),
                                                  pa.array(np.concatenate(keys).view(np.int64))) for keys in (subsets, rarest, sketches)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(size, pa.int64()), pa.array(np.array(first).view(np.int64)),
                     pa.array(np.array(second).view(np.int64)), *lists],
                    ["id", "n", "print_a", "print_b", "subsets", "rarest", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        run, "id bigint, n bigint, print_a bigint, print_b bigint, subsets array<bigint>, rarest array<bigint>, sketch array<bigint>")


def shared_keys(members: DataFrame) -> DataFrame:
    """Members (key, id, n, lead) of keys that several sets share, each with its key's ``pivot``, the least by lead."""
    pivots = (members.groupBy("key").agg(F.min(F.struct("lead", "n", "id")).alias("pivot"), F.count("*").alias("held"))
              .where("held > 1").drop("held"))
    return members.join(pivots, "key")


def plausible(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """``pairs`` (a, b) without those whose sketches differ in more bits than similar sets can differ in shingles.

    Two sets differ in at least as many shingles as their sketches in bits, so no similar pair is lost.
    """
    for side in ("a", "b"):
        own = sets.where("size(sketch) > 0").select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return pairs.where((like.whole + like.part) * bits <= (like.whole - like.part) * (F.col("n_a") + F.col("n_b"))).select("a", "b").distinct()


def compare_sets(docs: DataFrame, pairs: DataFrame, like: Likeness, id_col: str, text_col: str) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are similar.

    Each set travels once for each pair to the place of b. A b with many partners is
    compared in several places, to each of which its own set is copied.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    dealt = pairs.join(parts, "b").withColumn("part", F.pmod(F.hash("a"), "parts"))
    wanted = written(dealt.select(F.col("a").alias("id"), "b", "part", F.lit(1).alias("member")).union(
        parts.select("b", "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), F.lit(0))))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = join_counted(texts, wanted, "id", "inner").select("text", "id", "b", "part", "member")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(0), like.words)], pa.binary())
            yield pa.RecordBatch.from_arrays([sets, *batch.columns[1:]], ["shingles", "id", "b", "part", "member"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pivots = None, []
        for batch in batches:
            similar = []
            for data, a, b, part, member in zip(batch.column(0), *(column.to_pylist() for column in batch.columns[1:])):
                shingles = np.frombuffer(data.as_buffer(), _U)
                if (b, part) != place:
                    place, pivots = (b, part), []
                if not member:
                    pivots.append(shingles.copy())
                    continue
                for pivot in pivots:
                    common = len(np.intersect1d(shingles, pivot, assume_unique=True))
                    if like.alike(common, len(shingles), len(pivot)):
                        similar.append((a, b))
                        break
            if similar:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*similar)], ["a", "b"])

    sets = asked.mapInArrow(gather, "shingles binary, id bigint, b bigint, part bigint, member int")
    return (sets.repartition("b", "part").sortWithinPartitions("b", "part", "member")
            .mapInArrow(compare, "a bigint, b bigint"))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                       similarity: float = 0.9) -> DataFrame:
    """One row for each document: its id, ``n_shingles`` and ``component_id``, the smallest id linked to it.

    Documents are linked if their shingles of ``words`` words have a Jaccard similarity of at least ``similarity``.
    """
    like = Likeness.of(words, similarity)
    counts, sizes = count_shingles(docs, like, text_col)
    sets = written(describe_sets(docs, counts, cheapest_boundary(counts, sizes, like), like, id_col, text_col))
    prints = ["n", "print_a", "print_b"]
    nodes = materialize(sets.where("n > 0 and id is not null").groupBy(*prints).agg(F.min("id").alias("node")))
    single = sets.join(nodes.select("node", *prints), [F.col("id") == F.col("node"), *(sets[p] == nodes[p] for p in prints)],
                       "left_semi").dropDuplicates(["id", *prints])

    lacking = F.when(F.col("pos") == 0, 0).when(F.col("pos") <= F.col("n"), 1).otherwise(2)
    subsets = shared_keys(single.select("id", "n", F.posexplode("subsets").alias("pos", "key"))
                          .select("key", "id", "n", lacking.alias("lead")))
    small_links = subsets.where(f"id != pivot.id and {like.part} * (lead + pivot.lead) <= {like.whole - like.part} * (n - lead)").select(
        F.col("id").alias("a"), F.col("pivot.id").alias("b"))

    lists = written(shared_keys(single.select("id", "n", F.posexplode("rarest").alias("lead", "key"))))
    to_pivot = lists.where("id != pivot.id and " + like.compatible("n", "lead", "pivot.n", "pivot.lead")).select(
        F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct()
    to_pivot = materialize(plausible(to_pivot, single, like))
    links = materialize(small_links.union(compare_sets(docs, to_pivot, like, id_col, text_col)).distinct())

    # What is still apart from its pivot may be similar to another member of the list.
    found = components(links)
    label = lambda rows, column, name: rows.join(
        found.select(F.col("id").alias(column), F.col("component").alias(name)), column, "left").withColumn(
        name, F.coalesce(name, column))
    placed = label(label(lists.withColumn("pivot_id", F.col("pivot.id")), "id", "component"), "pivot_id", "pivot_component")
    placed = written(placed.select("key", "id", "n", "lead", "component", (F.col("component") != F.col("pivot_component")).alias("apart")))
    other = placed.select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "lead", "component", "apart")))
    rest = (placed.where("apart").join(other, "key")
            .where("component != other_component and (not other_apart or id < other_id) and "
                   + like.compatible("n", "lead", "other_n", "other_lead"))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
    more = materialize(compare_sets(docs, materialize(plausible(rest, single, like)), like, id_col, text_col))
    if not more.isEmpty():
        found = components(links.union(more))

    final = nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        *prints, F.coalesce("component", "node").alias("component"))
    return (sets.select("id", *prints).join(final, prints, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                     similarity: float = 0.9) -> DataFrame:
    """The rows of ``docs`` without those linked to a document with a smaller id. Rows with a null id stay."""
    copy = free_name(docs, "copy_of_another")
    copies = materialize(similar_components(docs, id_col, text_col, words, similarity).where(f"{id_col} != component_id")
                         .select(F.col(id_col).alias(copy)).distinct())
    return join_counted(docs, copies, F.col(id_col).cast("long") == F.col(copy), "left_anti")
