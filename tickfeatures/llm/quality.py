"""Quality scores: ridge regression on random Fourier features of document statistics.

Each document is reduced to a few statistics of its characters, words and repetitions.
Random Fourier features of them approximate a Gaussian kernel, ridge weights come from
normal equations summed over partitions, and isotonic regression turns the result into
the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import labelled_sample, read_table, stored
from tickfeatures.llm.language_id import in_fold
from tickfeatures.llm.words import Block, ascii_lower, mix, text_blocks, word_hashes
from tickfeatures.session import ship_package

MAX_LABELLED = 100_000
N_FEATURES = 400
# Tasks that sum the normal equations; the driver adds up as many matrices.
FIT_TASKS = 8
RIDGE = 1e-3
KERNEL_WIDTH = 3.0
SCORE_BINS = 1_000
GOOD_SCORE = 0.7


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each text."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in each text, and how often its most frequent one occurs."""
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    most = np.zeros(n)
    np.maximum.at(most, text[at], np.diff(np.append(at, len(keys))))
    return np.bincount(text[at], minlength=n), most


def statistics(block: Block) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    byte, n = block.data, len(block)
    size = np.maximum(1, np.diff(block.offsets))
    upper, digit = (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    letter = upper | ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    stop = np.isin(byte, np.frombuffer(b".,;:'\"-?()", np.uint8))
    symbol = ~(letter | digit | stop | (byte <= 32))
    starts, ends, first = block.words()
    words = np.diff(first)
    text = np.repeat(np.arange(n), words)
    hashes = word_hashes(ascii_lower(byte), starts, ends)
    length = ends - starts
    distinct, most = _repeats(hashes, text, n)
    same = text[1:] == text[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    distinct_pairs, most_pairs = _repeats(pairs, text[1:][same], n)
    doubled = np.bincount(text[1:][same & (hashes[1:] == hashes[:-1])], minlength=n)
    count = np.maximum(1, words)
    n_pairs = np.maximum(1, words - 1)
    ends_symbol = symbol[ends - 1] if len(ends) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(words), np.log1p(_per_text(byte == 10, block.offsets)),
        np.bincount(text, length, n) / count, np.bincount(text, length <= 3, n) / count,
        np.bincount(text, length > 20, n) / count, np.bincount(text, ends_symbol, n) / count,
        *[np.sqrt(_per_text(x, block.offsets) / size) for x in (upper, digit, stop, symbol, byte >= 128, byte <= 32)],
        distinct / count, most / count, distinct_pairs / n_pairs, most_pairs / n_pairs, doubled / n_pairs])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            rows = statistics(block)
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), values], ["id", "x"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    # Calibration: the ridge scores where a new level begins, and the levels.
    edges: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(0, 1 / KERNEL_WIDTH, (x.shape[1], N_FEATURES))
        waves = np.cos(((x - self.mean) / self.scale).clip(-8, 8) @ directions + random.uniform(0, 2 * np.pi, N_FEATURES))
        return np.column_stack([np.ones(len(x)), waves * np.sqrt(2 / N_FEATURES)])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return (self.features(x) @ self.weights).clip(0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.edges, self.levels)


def _normal_equations(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
    for batch in batches:
        if len(batch):
            z = model.features(_matrix(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks]) if blocks else np.zeros(0)


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel, calibrated: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column("x"))
            scores = model.score(x) if calibrated else model.raw(x)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``x``, the statistics of the whole text, for every row; null is empty."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _statistics, f"id {kind}, x array<double>")


def fit_quality(statistics_: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fits on at most ``max_labelled`` labelled documents; a fifth of them calibrate.
    Without any labelled document every score is 0.5."""
    sample = labelled_sample(labels, label_col, id_col, max_labelled)
    rows = stored(statistics_.join(sample, "id").withColumn("calibrates", F.pmod(F.xxhash64("id"), F.lit(5)) == 0),
                  "labelled-statistics")
    width = rows.select(F.max(F.size("x"))).first()[0]
    if not width:
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(N_FEATURES + 1), np.array([0.0]), np.array([0.5]))
    moments = rows.select(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    mean, scale = np.array(moments[:width]), np.array(moments[width:])
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), np.zeros(N_FEATURES + 1), np.array([0.0]), np.array([0.5]))
    sums = rows.where("not calibrates").select("x", "label").coalesce(FIT_TASKS).mapInArrow(
        partial(_normal_equations, model=model), "total binary").collect()
    total = sum(np.frombuffer(r[0]).reshape(N_FEATURES + 1, -1) for r in sums)
    count = max(1.0, total[0, 0])
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * count / N_FEATURES * np.eye(N_FEATURES + 1), total[:, -1])
    raw = rows.where("calibrates").select("id", "x").mapInArrow(
        partial(_scored, model=model, calibrated=False), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    bins = raw.join(sample, "id").groupBy(F.round(F.col("score") * SCORE_BINS).alias("bin")).agg(
        F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect()
    if bins:
        model.edges = np.array([b["bin"] for b in bins]) / SCORE_BINS
        model.levels = isotonic(np.array([b["share"] for b in bins]), np.array([b["n"] for b in bins], float))
    return model


def score_quality(statistics_: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) for every row of ``document_statistics``."""
    kind = statistics_.schema["id"].dataType.simpleString()
    return statistics_.mapInArrow(partial(_scored, model=model, calibrated=True), f"id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels of three quarters of them."""
    held_out = in_fold(4, 2)
    measured = stored(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    model = fit_quality(measured, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(measured, model).select(
        F.col("id").alias("doc_id"), in_fold(4, 2, "id").alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
