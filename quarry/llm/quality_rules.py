"""Rule-based quality filter whose cutoffs carry a statistical guarantee.

Each document gets a handful of counts (words, symbols, repeated lines and
phrases). Every rule divides a share built from them by the share that is
suspicious; the greatest of these ratios is the document's suspicion. Each stratum
has one cutoff for it. A cutoff is taken only if labelled good documents show, with
an exact binomial (Clopper-Pearson) upper bound, that it rejects few of them. The
error probability is divided among the strata (Bonferroni), so the promise holds in
all of them at once. Within a stratum, cutoffs are tested from the loosest on, each at
full level, up to the first that fails (a fixed sequence, which needs no further
correction); the last that passed is used. With the defaults and four strata about 220
good labels suffice. A stratum with too few labels keeps its documents.

Null texts have no words. A document without words, or with a null stratum, is
treated like any other; a null stratum is a stratum of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.textblocks import (Block, Words, find_words, mix, prefix_hashes, sequence_hashes, span_hashes,
                                   text_blocks)
from quarry.session import materialize

REPEAT_WINDOW = 8
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits")
_U = np.uint64


class Rule(NamedTuple):
    """``ratio`` is 1 where the rule alone makes a text suspicious."""

    name: str
    ratio: Column


def rules() -> list[Rule]:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        Rule("long_words", F.col("word_chars") / (10 * words)),
        Rule("symbols", F.col("n_symbols") / (0.1 * words)),
        Rule("repeated_lines", F.col("n_dup_lines") / (0.5 * F.greatest(F.col("n_lines"), F.lit(1)))),
        Rule("repeated_words", F.col("n_repeat_words") / (0.5 * words)),
        Rule("capitals", F.col("n_upper") / (0.4 * chars)),
        Rule("digits", F.col("n_digits") / (0.4 * chars)),
    ]


#: Cutoffs tried: multiples of 1 / ``STEPS``, below ``BINS / STEPS``.
STEPS, BINS = 20, 60


def repeated_in_document(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its document holds it earlier, and whether it holds it more than once."""
    _, first, group, count = np.unique(mix(hashes + document.astype(_U) * _U(0x9E3779B97F4A7C15)),
                                       return_index=True, return_inverse=True, return_counts=True)
    return first[group] != np.arange(len(hashes)), count[group] > 1


def repeated_words(hashes: np.ndarray, words: Words, document: np.ndarray) -> np.ndarray:
    """Marks words inside a window of eight that the same document holds again."""
    windows = sequence_hashes(hashes, REPEAT_WINDOW)
    at = np.flatnonzero(document[:len(windows)] == document[REPEAT_WINDOW - 1:]) if len(windows) else np.zeros(0, int)
    _, again = repeated_in_document(windows[at], document[at])
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at[again], 1)
    np.add.at(change, at[again] + REPEAT_WINDOW, -1)
    return np.cumsum(change)[:-1] > 0


def count_block(block: Block) -> list[np.ndarray]:
    """The counts of ``COUNTS`` for every document of a block."""
    data, offsets, documents = block.data, block.offsets, len(block.offsets) - 1
    words = find_words(block)
    document = np.repeat(np.arange(documents), np.diff(words.first))
    sums = prefix_hashes(data)

    def total(marks: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return running[offsets[1:]] - running[offsets[:-1]]

    starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([offsets[1:], breaks]))
    held = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[held], line_end[held]
    line_document = np.searchsorted(offsets, line_start, "right") - 1
    earlier, _ = repeated_in_document(span_hashes(sums, line_start, line_end), line_document)
    repeats = repeated_words(span_hashes(sums, words.start, words.end), words, document)
    per_document = lambda owner, weight=None: np.bincount(owner, weight, documents).astype(np.int64)
    return [np.diff(words.first), per_document(document, starts_char[words.end] - starts_char[words.start]),
            total(IS_SYMBOL[data]), per_document(line_document, earlier), per_document(document, repeats),
            per_document(line_document), total((data >= 65) & (data <= 90)), total((data >= 48) & (data <= 57))]


def count_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each document: its id, the columns in ``keep`` and the counts of ``COUNTS``."""
    kept = [docs.schema[c] for c in (id_col, *keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [count_block(block) for block in text_blocks(batch.column(0))]
            if blocks:
                counts = [pa.array(np.concatenate(parts).astype(np.int64)) for parts in zip(*blocks)]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *counts], [f"c{i}" for i in range(len(kept) + len(COUNTS))])

    schema = ", ".join([f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(kept)]
                       + [f"c{i + len(kept)} bigint" for i in range(len(COUNTS))])
    return docs.select(text_col, id_col, *keep).mapInArrow(run, schema).toDF(id_col, *keep, *COUNTS)


def certified(rejected: int, total: int, limit: float, error: float) -> bool:
    """Whether the exact upper bound (Clopper-Pearson, at ``error``) of a rejection rate is at most ``limit``.

    That is so when seeing ``rejected`` or fewer of ``total`` is at most ``error``
    likely at the rate ``limit``. Terms are summed downwards until they vanish.
    """
    if rejected >= limit * total:
        return False
    term = math.exp(math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
                    + rejected * math.log(limit) + (total - rejected) * math.log1p(-limit))
    tail = term
    for k in range(rejected, 0, -1):
        term *= k / (total - k + 1) * (1 - limit) / limit
        tail += term
        if term < tail * 1e-12:
            break
    return tail <= error


def choose_cutoffs(signals: DataFrame, labels: DataFrame, stratum: str, id_col: str = "doc_id",
                   label_col: str = "quality", false_rejection: float = 0.02, error: float = 0.05) -> dict:
    """The cutoff of each stratum that has one, from documents labelled 1 in ``label_col``.

    Only counts by stratum and bin leave the executors. ``stratum`` must
    have few values. Repeated labels of a document count once, at their lowest.
    """
    good = labels.groupBy(F.col(id_col)).agg(F.min(label_col).alias("label")).where("label = 1").select(id_col)
    suspicion = F.greatest(*(rule.ratio for rule in rules()))
    counted = (signals.join(good, id_col, "left_semi")
               .groupBy(F.col(stratum).alias("stratum"), F.least(F.ceil(suspicion * STEPS), F.lit(BINS)).cast("int").alias("bin"))
               .count().collect())
    histograms: dict[object, list[int]] = {}
    for row in counted:
        histograms.setdefault(row["stratum"], [0] * (BINS + 1))[row["bin"]] += row["count"]
    cutoffs = {}
    for value, histogram in histograms.items():
        total, above = sum(histogram), 0
        for cut in range(BINS - 1, -1, -1):  # rejecting everything above the cut, loosest first
            above += histogram[cut + 1]
            if not certified(above, total, false_rejection, error / len(histograms)):
                break
            cutoffs[value] = cut / STEPS
    return cutoffs


def apply_cutoffs(signals: DataFrame, cutoffs: dict, stratum: str) -> DataFrame:
    """Add ``failed_rules``, the names of the rules whose ratio exceeds the cutoff of the document's stratum."""
    cut = F.lit(None).cast("double")
    for value, limit in cutoffs.items():
        cut = F.when(F.col(stratum).eqNullSafe(F.lit(value)), F.lit(limit)).otherwise(cut)
    failed = [F.when(F.ceil(rule.ratio * STEPS) > F.round(cut * STEPS), F.lit(rule.name)) for rule in rules()]
    return signals.withColumn("failed_rules", F.array_compact(F.array(*failed)))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Counts and verdict for each document.

    ``base_failed`` marks texts under 20 words or with over 30 % repeated words.
    ``kept`` is true for the others if no certified cutoff rejects them.
    """
    signals = materialize(count_signals(docs, id_col, text_col, (stratum,)))
    judged = apply_cutoffs(signals, choose_cutoffs(signals, labels, stratum, id_col), stratum)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(id_col, *COUNTS[:5], failed.alias("base_failed"),
                         (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
