"""Scoring with any model, versions of model folders, and the weights of the blend."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickfeatures.operators.evaluation import blend_errors, fit_weights, lowest_on_simplex
from tickfeatures.operators.intervals import ratio_range


def _rows(spark):
    return spark.createDataFrame([(f"r{i}", i % 4, float(i), float(i * i)) for i in range(50)],
                                 "row_id string, stock_id long, a double, b double")


def _members(spark, seed):
    rng = np.random.default_rng(seed)
    y = rng.lognormal(-5, 0.5, 400)
    noise = rng.normal(0, 0.2, 400)
    p = {"tree": y * (1 + noise), "embedding": y * (1.1 - noise + rng.normal(0, 0.1, 400)), "autoencoder": y * rng.uniform(0.2, 2, 400)}
    frame = pd.DataFrame({"row_id": [str(i) for i in range(400)], "fold": np.arange(400) % 5, "target": y, **p})
    return frame, spark.createDataFrame(frame).withColumn("fold", F.col("fold").cast("int"))


@pytest.mark.parametrize("seed", [1, 2])
def test_fitted_weights_are_as_good_as_a_fine_grid(spark, seed):
    frame, rows = _members(spark, seed)
    found = fit_weights(rows, ["tree", "embedding", "autoencoder"]).toPandas().set_index("model")
    off = np.stack([(frame.target - frame[m]) / frame.target for m in found.index])
    grid = [(a / 200, b / 200, 1 - (a + b) / 200) for a in range(201) for b in range(201 - a)]
    best = min(np.sqrt(np.mean((np.array(w) @ off) ** 2)) for w in grid)
    assert found.weight.min() >= 0 and found.weight.sum() == pytest.approx(1)
    assert found.blend_rmspe.iloc[0] <= best * 1.0000001
    assert found.blend_rmspe.iloc[0] == pytest.approx(np.sqrt(np.mean((found.weight.to_numpy() @ off) ** 2)))
    assert fit_weights(rows.limit(0), ["tree"]).isEmpty()


def test_weights_of_equal_and_of_useless_members():
    same = np.ones((3, 3))
    assert lowest_on_simplex(same) @ same @ lowest_on_simplex(same) == pytest.approx(1)
    assert lowest_on_simplex(np.diag([1.0, 1.0, 2.0])) == pytest.approx([0.4, 0.4, 0.2])
    assert lowest_on_simplex(np.array([[1.0, 2.0], [2.0, 5.0]])) == pytest.approx([1, 0])


def test_blend_errors_add_up(spark):
    _, rows = _members(spark, 3)
    weights = {"tree": 0.2, "embedding": 0.4, "autoencoder": 0.4}
    found = blend_errors(rows, weights).toPandas()
    assert len(found) == 24 and found.groupby("fold", dropna=False).n.nunique().eq(1).all()
    for _, model in found.groupby("model"):
        folds, pooled = model[model.fold.notna()], model[model.fold.isna()]
        assert (folds.n * folds.rmspe**2).sum() == pytest.approx((pooled.n * pooled.rmspe**2).iloc[0])
    wide = found.fillna({"fold": -1}).pivot(index="fold", columns="model", values="rmspe")
    assert (wide.blend <= sum(w * wide[m] for m, w in weights.items()) + 1e-12).all()


@pytest.mark.parametrize("n", [1, 7, 19, 500])
def test_nine_of_ten_true_values_are_in_range(spark, n):
    rng = np.random.default_rng(n)
    predictions = rng.uniform(0.001, 0.01, n)
    # Made up for the test: true values in steps, so that some ratios are equal.
    ratios = np.sort(rng.integers(1, 200, n) / 64)
    rows = [(float(p * r), float(p)) for p, r in zip(predictions, ratios)] + [(1.0, 0.0), (1.0, -1.0)]
    found = ratio_range(spark.createDataFrame(rows, "target double, prediction double").repartition(5))
    low, high = ratios[max(1, (n + 1) // 20) - 1], ratios[min(n, -(-19 * (n + 1) // 20)) - 1]
    assert (found.lower, found.upper) == (pytest.approx(low), pytest.approx(high)) and found.coverage >= 0.9
    row = found.around(spark.createDataFrame([(2.0,)], "target double")).first()
    assert (row.lower, row.upper) == (2 * found.lower, 2 * found.upper)


def test_no_range_without_held_out_predictions(spark):
    none = spark.createDataFrame([], "target double, prediction double")
    assert ratio_range(none).around(spark.createDataFrame([(2.0,)], "target double")).first() == (2.0, None, None, None)
