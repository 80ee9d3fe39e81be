"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has a learning rate of its
own, and the L1 term keeps the weights of most features at zero, so that the model is a
short list of hashes and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import labelled_sample, read_table
from tickfeatures.llm.language_id import in_fold
from tickfeatures.llm.words import Block, ascii_lower, mix, text_blocks, word_hashes
from tickfeatures.session import ship_package

# Labelled documents used at most; they are read by the one task that trains.
MAX_LABELLED = 20_000
BITS = 20
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 1.0
TOXIC_SCORE = 0.5
NOT_WORD = bytes(i for i in range(128) if not chr(i).isalnum())


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each text, one after the other, and their offsets:
    its words, pairs of neighbours, and pairs with one word between them."""
    starts, ends, first = block.words(NOT_WORD)
    words = word_hashes(ascii_lower(block.data), starts, ends)
    text = np.repeat(np.arange(len(block)), np.diff(first))
    parts, texts = [words], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        parts.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
        texts.append(text[gap:][same])
    # The text's number above the feature's bits: one sort finds the distinct ones.
    keys = np.concatenate(texts).astype(np.int64) << BITS | (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)
    keys = np.unique(keys)
    return keys & ((1 << BITS) - 1), np.searchsorted(keys, np.arange(len(block) + 1) << BITS)


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        dense = np.zeros(1 << BITS)
        dense[self.features] = self.weights
        found, offsets = text_features(block)
        sums = np.concatenate([[0.0], np.cumsum(dense[found])])
        return 1 / (1 + np.exp(-(sums[offsets[1:]] - sums[offsets[:-1]] + self.bias).clip(-30, 30)))


def ftrl(examples: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """FTRL-proximal over the examples' feature sets; the last coordinate is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == 1 << BITS, 0.0, L1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            at = np.append(examples[i], 1 << BITS)
            w = weight(at)
            gradient = 1 / (1 + np.exp(-w.sum().clip(-30, 30))) - labels[i]
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / ALPHA * w
            n[at] += squared
    all_weights = weight(np.arange((1 << BITS) + 1))
    used = np.flatnonzero(all_weights[:-1])
    return ToxicityModel(used, all_weights[used], float(all_weights[-1]))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found, offsets = text_features(block)
            examples += np.split(found.astype(np.int32), offsets[1:-1])
            labels.append(batch.column("label").to_numpy()[block.first:block.first + len(block)])
    if examples:
        model = ftrl(examples, np.concatenate(labels))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.bias))], ["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fits on at most about ``max_labelled`` labelled documents, whole texts.  Without any
    labelled document every score is 0.5."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(labels, label_col, id_col, max_labelled)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("id")).select("text", "label")
    found = ordered.mapInArrow(_train, "feature long, weight double").collect()
    features = np.array([r[0] for r in found if r[0] >= 0], np.int64)
    weights = np.array([r[1] for r in found if r[0] >= 0])
    return ToxicityModel(features, weights, sum(r[1] for r in found if r[0] < 0))


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(model.score(block))], ["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is more toxic) for every row, from its
    whole text.  A null or empty text has the score of a text without known features."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_scored, model=model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labels of four fifths of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
