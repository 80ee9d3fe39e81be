"""Hard negatives against a plain version that scores every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfeatures.llm import hard_negatives
from tickfeatures.llm.hard_negatives import mine_hard_negatives, pack, unpack

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, anchors):
    """All results as a set of rows; ``rows`` are (id, vector, label)."""
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    found = set()
    for a, va, la in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in whole if i != a)
        for fall, p, _ in [s for s in scored if s[2] == la][:5]:
            fits = [s for s in scored if s[2] != la and -30 * fall <= -100 * s[0] <= -90 * fall][:10]
            found |= {(a, p, k + 1, n, -fall, -f) for k, (f, n, _) in enumerate(fits)}
    return found


def made_up_vectors():
    """Invented vectors around two points, with ties, zeros and negative scores."""
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-2, 4, 4) / 4).tolist(), int(rng.integers(0, 3))) for i in range(-20, 180)]
    return rows + [(i, [0.0] * 4, 1) for i in range(180, 190)] + [(190, [-3.0] * 4, 7), (200, [0.5] * 4, 8)]


@pytest.mark.parametrize("block", [16, 8192])
def test_same_as_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block // 4)
    rows = made_up_vectors()
    # Made up for the test: rows that take no part, and a repeated one.
    odd = [(None, [1.0] * 4, 1), (300, None, 1), (310, [1.0] * 4, None), (320, [1.0, None, 1.0, 1.0], 1),
           (330, [float("nan")] * 4, 1), (340, [float("inf")] * 4, 1), rows[5]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    found = [tuple(r) for r in mine_hard_negatives(vectors, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 300
    assert set(found) == plain(rows, {i for i, _, _ in rows if i % 10 == 0})


def test_odd_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("id") >= 0).isEmpty()
    # Made up for the test: a very large component, a short vector and an empty one.
    rows = [(1, [1e30, 1.0], 1, ""), (2, [1e30], 1, ""), (3, [], 2, ""), (4, [1.0], 2, "")]
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") >= 0).count() >= 0


def test_keys_sort_like_their_fields():
    fields = [(a, s, n, i) for a in (-5, 0, 2**62) for s in (-(2**63), -1, 0, 2**63 - 1) for n in (False, True) for i in (-1, 7)]
    assert sorted(fields, key=lambda f: (f[0], -f[1], f[2], f[3])) == [unpack(k) for k in sorted(pack(*f) for f in fields)]
