"""Language identification with averaged, hashed subword embeddings.

A text is the average of the embeddings of its overlapping byte trigrams and
4-grams, hashed into a fixed number of rows; a linear layer and a softmax turn it
into language probabilities. The model is trained in numpy by stochastic gradient
descent on a sample of distinct texts, up to ``SAMPLE`` of each language. A part of the sample is held
back to set the softmax temperature and the score under which a prediction is
rejected. For prediction both layers fold into one table of a weight for each
gram and language.

Texts that are null or hold no letter are ``und`` with score 0 and are rejected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.textblocks import LOWER, Block, in_slices, text_blocks
from quarry.session import materialize

UNKNOWN = "und"
BITS = 13
#: Distinct texts of each language that the model learns from.
SAMPLE = 500
LETTER = re.compile(r"[^\W\d_]")
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True


class LanguageModel(NamedTuple):
    """``weights[k, g]`` is what gram row g says for language k; ``threshold`` rejects lower scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def gram_rows(data: np.ndarray) -> list[np.ndarray]:
    """Hash rows of the trigram and of the 4-gram that start at each byte."""
    low = LOWER[data].astype(np.uint32)
    rows = []
    for size in (3, 4):
        total = np.zeros(max(len(low) - size + 1, 0), np.uint32)
        for k in range(size):
            total = (total + low[k:k + len(total)]) * np.uint32(0x9E3779B1 + 2 * size)
        total ^= total >> np.uint32(15)
        rows.append((total * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))
    return rows


def document_means(block: Block, table: np.ndarray) -> np.ndarray:
    """Mean of ``table``'s columns over the grams inside each document (one row for each row of ``table``)."""
    means = np.zeros((len(block.offsets) - 1, len(table)))
    count = np.zeros(len(means))
    for size, rows in zip((3, 4), gram_rows(block.data)):
        first = np.minimum(block.offsets[:-1], len(rows))
        last = np.clip(block.offsets[1:] - size + 1, first, len(rows))
        count += last - first
        for k, values in enumerate(table):
            running = np.concatenate([[0.0], np.cumsum(values[rows], dtype=np.float64)])
            means[:, k] += running[last] - running[first]
    return means / np.maximum(count, 1)[:, None]


def sample_features(docs: DataFrame, text_col: str, label_col: str, limit: int) -> tuple[np.ndarray, list[str]]:
    """Gram shares and labels of up to ``limit`` distinct texts of each label, those with the least hashes.

    The hashes alone are reduced and ordered first, so only texts that are picked leave their
    partition. Hashes are spread evenly: where a label has many texts, those below a bound that
    leaves about twice ``limit`` are ordered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shares = []
            for block in text_blocks(batch.column(0), 1):
                rows = np.concatenate(gram_rows(block.data))
                part = np.bincount(rows, minlength=1 << BITS) / max(len(rows), 1)
                shares.append(zlib.compress(part.astype(np.float16).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(shares, pa.binary())], ["label", "shares"])

    labelled = (docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
                .select(F.col(text_col).alias("text"), F.col(label_col).alias("label"), F.xxhash64(text_col).alias("hash")))
    distinct = materialize(labelled.select("label", "hash").distinct())
    sizes = distinct.groupBy("label").agg(F.count("*").alias("size"))
    position = F.col("hash") / 2.0 ** 64 + 0.5
    near = distinct.join(F.broadcast(sizes), "label").where(position * F.col("size") <= 2 * limit + 100)
    least = Window.partitionBy("label").orderBy("hash")
    chosen = near.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= limit).select("label", "hash")
    picked = (labelled.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "hash").agg(F.first("text").alias("text"))
              .orderBy("hash", "label"))
    rows = picked.select("text", "label").mapInArrow(run, "label string, shares binary").collect()
    features = np.zeros((len(rows), 1 << BITS), np.float16)
    for i, row in enumerate(rows):
        features[i] = np.frombuffer(zlib.decompress(row["shares"]), np.float16)
    return features, [row["label"] for row in rows]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(features: np.ndarray, labels: list[str], width: int = 16, epochs: int = 30, rate: float = 40.0,
        rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the rows; set temperature and threshold on the rest.

    The threshold lies where at most a share ``rejected`` of the correctly
    predicted held-back texts would be lost, and never above one half.
    """
    languages = sorted(set(labels)) or [UNKNOWN]
    target = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    order = random.permutation(len(target))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    embedding = random.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    layer += random.normal(0, 0.1, layer.shape).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(train), 32):
            rows = random.permutation(train)[:32] if at == 0 else train[at:at + 32]
            x = features[rows].astype(np.float32)
            mean = x @ embedding
            wrong = softmax(mean @ layer + bias)
            wrong[np.arange(len(rows)), target[rows]] -= 1
            wrong /= len(rows)
            grown = x.T @ (wrong @ layer.T)
            layer -= 0.05 * step * (mean.T @ wrong)
            bias -= 0.002 * step * wrong.sum(0)
            embedding -= step * grown
    weights = (embedding @ layer).T
    logits = features[held].astype(np.float32) @ weights.T + bias
    if not len(held):
        return LanguageModel(languages, weights, bias, 1.0, 0.0)
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
    temperature = min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss)
    scores = softmax(logits / temperature)
    right = np.sort(scores.max(1)[scores.argmax(1) == target[held]])
    threshold = min(0.5, float(right[int(len(right) * rejected)]) * 0.9) if len(right) else 0.0
    return LanguageModel(languages, weights, bias, temperature, threshold)


def train_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang", limit: int = SAMPLE) -> LanguageModel:
    """Fit on at most ``limit`` distinct texts of each language; rows without text or label are passed over."""
    return fit(*sample_features(docs, text_col, label_col, limit))


def has_letters(block: Block) -> np.ndarray:
    """Whether each document holds a letter of any script."""
    running = np.concatenate([[0], np.cumsum(IS_LETTER[block.data])])
    found = running[block.offsets[1:]] > running[block.offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = LETTER.search(block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode()) is not None
    return found


def judge_texts(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and acceptance of every text in an Arrow column."""
    best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    for block in text_blocks(column):
        chances = softmax((document_means(block, model.weights) + model.bias) / model.temperature)
        known = has_letters(block)
        best.append(np.where(known, chances.argmax(1), len(model.languages)))
        scores.append(np.where(known, chances.max(1), 0.0))
    pick, score = np.concatenate(best), np.concatenate(scores)
    accepted = (pick < len(model.languages)) & (score >= model.threshold)
    return np.array([*model.languages, UNKNOWN], object)[pick], score, accepted


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, then lang_pred, score and accepted.

    A column of ``docs`` that bears one of these three names is replaced.
    """
    added = ("lang_pred", "score", "accepted")
    others = [c for c in docs.columns if c not in (text_col, *added)]
    held = docs.sparkSession.sparkContext.broadcast(model)  # languages x 2**BITS weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            names, scores, accepted = judge_texts(batch.column(0), held.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                [f"c{i}" for i in range(len(others) + 3)])

    kinds = [docs.schema[c].dataType.simpleString() for c in others] + ["string", "double", "boolean"]
    schema = ", ".join(f"c{i} {kind}" for i, kind in enumerate(kinds))
    return docs.select(text_col, *others).mapInArrow(run, schema).toDF(*others, *added)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, with all their columns."""
    place = docs.columns.index(text_col)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield batch.filter(pa.array(judge_texts(batch.column(place), held.value)[2]))

    return docs.mapInArrow(run, docs.schema)
