"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as its positives do.

Anchors are scored against all rows in blocks, and a block hands on only the pairs that can
still matter.  These are packed into keys of anchor, descending score and id, and one
``repartitionAndSortWithinPartitions`` brings every anchor's pairs together in that order.
An iterator then reads them once: each positive opens a window of scores, and negatives are
given out to the windows that they fall into, so no anchor's pairs are ever held in memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.llm.common import stored
from tickfeatures.session import ship_package

N_POSITIVES = 5
N_NEGATIVES = 10
# A negative's score lies between these percentages of its positive's score.
LOW, HIGH = 30, 90
# Vector components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
ANCHORS_PER_BLOCK = 1024
ROWS_PER_BLOCK = 8192

PAIR_SCHEMA = "anchor_id long, score long, is_negative boolean, other_id long"
MINED_SCHEMA = ("anchor_id long, positive_id long, rank int, negative_id long, "
                "positive_score long, negative_score long")
# Big-endian fields, so that comparing the packed bytes compares the fields in turn.
KEY = struct.Struct(">QQ?Q")
SIGN, TOP = 1 << 63, (1 << 64) - 1


def pack(anchor: int, score: int, is_negative: bool, other: int) -> bytes:
    """A key that sorts by anchor, falling score, positives first, and id."""
    return KEY.pack(anchor + SIGN, TOP - (score + SIGN), is_negative, other + SIGN)


def unpack(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, is_negative, other = KEY.unpack(key)
    return anchor - SIGN, TOP - score - SIGN, is_negative, other - SIGN


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers) of the rows that take part."""
    x = F.col(vector_col)
    is_finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                         & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & is_finite)
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * F.lit(float(SCALE))).cast("long"))
    rows = rows.select(F.col(id_col).cast("long").alias("id"),
                       F.struct(F.col(label_col).cast("string").alias("label"), scaled.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """List values as the rows of a matrix, filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _scores(anchors: pa.Table, rows: pa.Table) -> np.ndarray:
    """Inner products of all anchors with all rows, exact; beyond 64 bits, the nearest value."""
    width = max(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max() for t in (anchors, rows))
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    largest = float(width) * np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0)
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    exact = a.astype(object) @ b.T.astype(object)
    return np.clip(exact, -SIGN, SIGN - 1).astype(np.int64)


def _labels(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate([t["label"].to_numpy() for t in (anchors, rows)])
    codes = np.unique(values.astype(str), return_inverse=True)[1]
    return codes[:len(anchors)], codes[len(anchors):]


def window_limits(positive_score: int) -> tuple[int, int]:
    """The lowest and highest score of a negative for a positive of this score."""
    return -(-LOW * positive_score // 100), HIGH * positive_score // 100


def _pair_table(anchor_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, are_positives: bool) -> pa.Table:
    return pa.table({"anchor_id": anchor_ids, "score": scores,
                     "is_negative": np.full(len(ids), not are_positives), "other_id": ids})


def _pairs(anchors: pa.Table, rows: pa.Table, want_positives: bool) -> pa.Table:
    """The pairs of one block of anchors and one of rows that can still be in the result:
    each anchor's best rows of its label, or the best others in each of its windows."""
    empty = np.zeros(0, np.int64)
    found = [(empty, empty)]
    if not len(anchors) or not len(rows):
        return _pair_table(empty, empty, empty, want_positives)
    rows = rows.sort_by("id")
    ids, anchor_ids = rows["id"].to_numpy(), anchors["id"].to_numpy()
    scores = _scores(anchors, rows)
    anchor_labels, labels = _labels(anchors, rows)
    windows = None if want_positives else anchors["positive_scores"].to_pylist()
    for i in range(len(scores)):
        same = labels == anchor_labels[i]
        open_ = np.flatnonzero(same & (ids != anchor_ids[i]) if want_positives else ~same)
        # The complement of a whole number falls as the number rises, and never overflows.
        order = open_[np.argsort(~scores[i, open_], kind="stable")]
        if want_positives:
            best = order[:N_POSITIVES]
        else:
            falling = ~scores[i, order]
            spans = []
            for low, high in map(window_limits, windows[i]):
                first, end = np.searchsorted(falling, ~high), np.searchsorted(falling, ~low, "right")
                spans.append(np.arange(first, max(first, min(end, first + N_NEGATIVES))))
            best = order[np.unique(np.concatenate(spans))]
        found.append((np.full(len(best), i), best))
    at, other = map(np.concatenate, zip(*found))
    return _pair_table(anchor_ids[at], scores[at, other], ids[other], want_positives)


def _scored_pairs(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, want_positives: bool) -> DataFrame:
    """``_pairs`` of every block of anchors with every block of rows, one pair of blocks a task."""
    row_blocks, anchor_blocks = -(-n_rows // ROWS_PER_BLOCK) or 1, -(-n_anchors // ANCHORS_PER_BLOCK) or 1

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def block(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)

    keys = ["row_block", "anchor_block"]
    left = anchors.select("*", block(anchor_blocks, "anchor_block"), every(row_blocks, "row_block")).groupBy(*keys)
    right = rows.select("*", block(row_blocks, "row_block"), every(anchor_blocks, "anchor_block")).groupBy(*keys)
    return left.cogroup(right).applyInArrow(lambda a, r: _pairs(a, r, want_positives), PAIR_SCHEMA)


def mine(keys: Iterable[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Reads pairs in the order of their keys and gives out ``MINED_SCHEMA`` rows."""
    anchor = None
    for key, _ in keys:
        anchor_id, score, is_negative, other = unpack(key)
        if anchor_id != anchor:
            anchor, n_positives, windows = anchor_id, 0, []
        if not is_negative:
            if n_positives < N_POSITIVES:
                n_positives += 1
                windows.append([other, score, *window_limits(score), 0])
            continue
        windows = [w for w in windows if w[2] <= score and w[4] < N_NEGATIVES]
        for window in windows:
            positive, positive_score, _, high, _ = window
            if score <= high:
                window[4] += 1
                yield anchor, positive, window[4], other, positive_score, score


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``MINED_SCHEMA`` rows: for each anchor and each of its first ``N_POSITIVES`` rows of the
    same label, the first ``N_NEGATIVES`` rows of other labels whose score is between ``LOW``
    and ``HIGH`` percent of the positive's.

    Higher scores come first, then smaller ids.  ``is_anchor`` is a condition on ``id``.  Rows with a
    null id, label, vector or component, or a component that is not finite, take no part.
    Of rows that share an id, the smallest in label and vector counts.  A shorter vector is
    filled up with zeros.  An anchor without positives, or a positive without negatives in
    its window, has no row; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(whole_vectors(vectors, id_col, vector_col, label_col), "whole-vectors")
    anchors = stored(rows.where(is_anchor), "anchors")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    nearest = _scored_pairs(rows, anchors, n_rows, n_anchors, True)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id"))
    positives = stored(nearest.withColumn("place", place).where(F.col("place") <= N_POSITIVES).drop("place"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("positive_scores"))
    negatives = _scored_pairs(rows, anchors.join(windows, "id"), n_rows, n_anchors, False)

    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = positives.unionAll(negatives).rdd.map(lambda p: (pack(*p), None))
    in_order = pairs.repartitionAndSortWithinPartitions(n_parts, lambda key: zlib.crc32(key[:8]) % n_parts)
    return spark.createDataFrame(in_order.mapPartitions(mine), MINED_SCHEMA)
