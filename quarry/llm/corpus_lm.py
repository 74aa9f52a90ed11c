"""Score documents by the cross-entropy difference of two n-gram models.

One model learns from all documents labelled as good (the target), the other from the
whole corpus (the background). Both use the same vocabulary of lower-cased words, the
same smoothing, and counts scaled to the same total, so their losses can be compared
word by word. A document's score is its mean loss under the target model minus that
under the background model: the lower, the more it reads like the target.

Words and word pairs are terms, known by 64-bit hashes. Documents are dealt into parts.
A part counts its own terms and sends each distinct one, in order, to the range of hashes
that it falls in. A range adds up the counts of all parts and answers each part in the order
in which it asked, so no hash travels back. With the answers a part scores its texts.
Documents without words have null losses and score.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.joins import join_counted, written
from quarry.llm.textblocks import BASE, find_words, mix, text_blocks, word_hashes

BACKOFF = 5.0
#: About so many words are counted in common, as one part. A range gets about twice as many terms at most.
COMMON = 1 << 20
WORD_BYTES = 6
_U = np.uint64


def packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed byte by byte: first all lowest bytes, last all highest, which are mostly 0."""
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all packed arrays end to end, and where each array ends."""
    arrays = [unpacked(data.as_py(), kind) for data in column]
    return np.concatenate(arrays), np.cumsum([len(a) for a in arrays])


def text_terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's pair with the word before it, then each word, as odd and even hashes; each word's document;
    and whether it is the first there. A first word has 0 before it."""
    found, row = [(np.zeros(0, _U), np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, bool))], 0
    for chunk in texts.chunks:
        for block in text_blocks(chunk):
            words = find_words(block)
            hashes = word_hashes(block, words)
            lengths = np.diff(words.first)
            first = np.zeros(len(hashes), bool)
            first[words.first[:-1][lengths > 0]] = True
            previous = np.where(first, _U(0), np.roll(hashes, 1))
            found.append((mix(previous * _U(BASE) + hashes) | _U(1), hashes & ~_U(1),
                          np.repeat(np.arange(len(lengths)) + row + block.first, lengths), first))
        row += len(chunk)
    pairs, words, document, first = map(np.concatenate, zip(*found))
    return np.concatenate([pairs, words]), document, first


def term_counts(parts: DataFrame, ranges: int) -> DataFrame:
    """For each part and range of hashes: how often the part's terms occur in good documents and in all of the corpus.

    ``words``, ``target_words`` and ``background_words`` are the distinct and all words of the range.
    """
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], _U)

    def ask(part: pa.Table) -> pa.Table:
        keys, document, _ = text_terms(part["text"])
        good = part["good"].to_numpy()[document]
        terms, background = np.unique(keys, return_counts=True)
        seen, times = np.unique(keys[np.concatenate([good, good])], return_counts=True)
        target = np.zeros(len(terms), np.int64)
        target[np.searchsorted(terms, seen)] = times
        cuts = np.searchsorted(terms, edges)
        return pa.table({"range": pa.array(np.arange(ranges)), "part": pa.repeat(part["part"][0], ranges)} | {
            name: pa.array([packed(values) for values in np.split(column, cuts)], pa.binary())
            for name, column in (("terms", terms), ("target", target), ("background", background))})

    def answer(asked: pa.Table) -> pa.Table:
        keys, ends = joined(asked["terms"], _U)
        terms, at = np.unique(keys, return_inverse=True)
        is_word = terms & _U(1) == 0
        columns = {"range": asked["range"], "part": asked["part"],
                   "words": pa.repeat(pa.scalar(int(is_word.sum()), pa.int64()), len(asked))}
        for name in ("target", "background"):
            total = np.bincount(at, joined(asked[name], np.int64)[0], len(terms)).astype(np.int64)
            columns[name] = pa.array([packed(values) for values in np.split(total[at], ends[:-1])], pa.binary())
            columns[f"{name}_words"] = pa.repeat(pa.scalar(int(total[is_word].sum()), pa.int64()), len(asked))
        return pa.table(columns)

    asked = parts.groupBy("part").applyInArrow(
        ask, "range bigint, part bigint, terms binary, target binary, background binary")
    return asked.groupBy("range").applyInArrow(
        answer, "range bigint, part bigint, words bigint, target binary, target_words bigint, "
                "background binary, background_words bigint")


def score_parts(parts: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: id, n_tokens, target_loss and background_loss, in nats per word."""
    def score(part: pa.Table, counts: pa.Table) -> pa.Table:
        keys, document, first = text_terms(part["text"])
        _, at = np.unique(keys, return_inverse=True)
        pair, word = np.split(at, 2)
        counts = counts.sort_by("range")
        size, target_words = (sum(counts[name].to_pylist()) for name in ("words", "target_words"))
        total = float(max(target_words, 1))
        lengths = np.bincount(document, minlength=len(part))
        columns = {"id": part["id"], "n_tokens": pa.array(lengths)}
        for model in ("target", "background"):
            times = joined(counts[model], np.int64)[0] * (total / max(sum(counts[f"{model}_words"].to_pylist()), 1))
            alone = (times[word] + 0.5) / (total + 0.5 * size)
            previous = np.where(first, 0.0, np.roll(times[word], 1))
            losses = -np.log((times[pair] + BACKOFF * alone) / (previous + BACKOFF))
            columns[f"{model}_loss"] = pa.array(
                np.bincount(document, losses, len(part)) / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table(columns)

    kind = parts.schema["id"].dataType.simpleString()
    return parts.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, target_loss double, background_loss double")


def cross_entropy_difference(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             label_col: str = "quality") -> DataFrame:
    """Train both models and score every document. The target is every document labelled 1."""
    good = (labels.where(F.col(label_col) == 1).select(F.col(id_col).cast("long").alias("_good")).where("_good is not null")
            .distinct())
    marked = join_counted(docs.select(id_col, text_col), good, F.col(id_col).cast("long") == F.col("_good"), "left")
    words = (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // WORD_BYTES
    # Copies of a text are dealt to different parts, as their ids differ.
    part = F.pmod(F.xxhash64(id_col, text_col), F.lit(words // COMMON + 1))
    parts = marked.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                          F.col("_good").isNotNull().alias("good"), part.alias("part"))
    scored = written(score_parts(parts, term_counts(parts, words // (2 * COMMON) + 1)))
    return scored.withColumnRenamed("id", id_col).withColumn("score", F.col("target_loss") - F.col("background_loss"))
