"""Forecast evaluation, fold assignment, fold averaging and blending.

Folds come from a seeded hash of the row key, so they do not depend on file order,
partitioning or reruns (unlike ``rand()`` or ``randomSplit``).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.functions.columns import row_id
from tickfeatures.functions.stats import rmse, rmspe

N_FOLDS = 5
# Fold seeds of the four model kinds.
SEEDS = {"trees": 1024, "embedding": 5197, "autoencoder": 2021, "tabnet": 8626}
# Weights of the final blend: trees, embedding network, autoencoder network.
BLEND_WEIGHTS = {"tree": 0.2, "embedding": 0.4, "autoencoder": 0.4}


def fold_of(key: Column, seed: int, n_folds: int = N_FOLDS) -> Column:
    """Fold number from the first 8 hex digits of md5('{seed}:{key}')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_folds).cast("int")


def usable(target: str = "target") -> Column:
    """Rows that can enter a percentage error: target present and non-zero (positive)."""
    return F.col(target).isNotNull() & (F.col(target) > 0)


def assign_folds(rows: DataFrame, seed: int, n_folds: int = N_FOLDS, group_col: str | None = None) -> DataFrame:
    """Adds ``fold`` to rows with a usable target; other rows are dropped.

    Folds are by row (key ``row_id``); ``group_col`` (such as ``time_id``) keeps each
    group in one fold instead.
    """
    key = F.col(group_col) if group_col else (F.col("row_id") if "row_id" in rows.columns else row_id())
    return rows.where(usable()).withColumn("fold", fold_of(key, seed, n_folds))


def error_summary(scored: DataFrame, by: list[str], y: str = "target", p: str = "prediction") -> DataFrame:
    """n, RMSPE and RMSE per group, over rows with a usable target."""
    ok = scored.where(usable(y))
    return ok.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        rmspe(y, p).alias("rmspe"),
        rmse(y, p).alias("rmse"),
    )


def cv_summary(scored: DataFrame, y: str = "target", p: str = "prediction") -> DataFrame:
    """RMSPE per fold plus a row with fold NULL holding the unweighted mean of the fold
    values (not the pooled value) and the total row count."""
    per_fold = (scored.where(usable(y)).groupBy("fold")
                .agg(F.count(F.lit(1)).alias("n"), rmspe(y, p).alias("rmspe")))
    overall = per_fold.agg(F.lit(None).cast("int").alias("fold"),
                           F.sum("n").cast("long").alias("n"), F.avg("rmspe").alias("rmspe"))
    return per_fold.select(F.col("fold").cast("int"), F.col("n").cast("long"), "rmspe").unionByName(overall)


def average_columns(df: DataFrame, columns: list[str], out: str = "prediction") -> DataFrame:
    """Row-wise arithmetic mean of prediction columns (one per fold model); NULL if any is."""
    total = None
    for c in columns:
        total = F.col(c) if total is None else total + F.col(c)
    return df.withColumn(out, total / F.lit(float(len(columns))))


def blend(df: DataFrame, weights: dict[str, float], out: str = "target") -> DataFrame:
    """Weighted sum of member prediction columns, matched on the row they share."""
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(c)
        total = term if total is None else total + term
    return df.withColumn(out, total)


def join_members(members: dict[str, DataFrame], key: str = "row_id", value: str = "prediction") -> DataFrame:
    """One row per key with one column per member, matched by key (never by position).

    Each member is a ``(key, value)`` frame; a key missing from a member gives NULL
    in that member's column.
    """
    joined = None
    for name, frame in members.items():
        part = frame.select(key, F.col(value).alias(name))
        joined = part if joined is None else joined.join(part, key, "full_outer")
    return joined


def blend_members(members: dict[str, DataFrame], weights: dict[str, float] | None = None,
                  key: str = "row_id", value: str = "prediction") -> DataFrame:
    """``(key, target)`` with target the weighted sum of the members' predictions;
    NULL when any member is NULL."""
    weights = BLEND_WEIGHTS if weights is None else weights
    joined = join_members({m: members[m] for m in weights}, key, value)
    return blend(joined, weights, "target").select(key, "target")


def average_members(folds: list[DataFrame], key: str = "row_id", value: str = "prediction") -> DataFrame:
    """``(key, prediction)``: mean of the fold models' predictions per key."""
    names = [f"fold_{i}" for i in range(len(folds))]
    joined = join_members(dict(zip(names, folds)), key, value)
    return average_columns(joined, names, value).select(key, value)


def blend_errors(rows: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``model``, ``fold``, ``n`` and ``rmspe`` for every member column of ``rows`` and for their
    weighted sum (``blend``), per fold and, with fold NULL, pooled over all rows."""
    models = blend(rows.where(usable()), weights, "blend")
    long = models.select("fold", "target", F.explode(F.create_map(
        *[part for m in [*weights, "blend"] for part in (F.lit(m), F.col(m))])).alias("model", "prediction"))
    each = F.explode(F.array(F.col("fold"), F.lit(None).cast("int"))).alias("fold")
    return long.select("model", "target", "prediction", each).groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("n"), rmspe("target", "prediction").alias("rmspe"))


def lowest_on_simplex(gram: np.ndarray) -> np.ndarray:
    """The weights w, none negative and summing to 1, with the lowest w' ``gram`` w.

    Of the members with a positive weight in the solution, all have the same slope; so every
    subset of members is solved for equal slopes, and the best solution without a negative
    weight wins.  Meant for a handful of members.
    """
    n = len(gram)
    best = min(np.eye(n), key=lambda w: w @ gram @ w)
    for size in range(2, n + 1):
        for chosen in map(list, combinations(range(n), size)):
            system = np.block([[gram[np.ix_(chosen, chosen)], np.ones((size, 1))], [np.ones((1, size)), np.zeros((1, 1))]])
            solved = np.linalg.lstsq(system, np.append(np.zeros(size), 1.0), rcond=None)[0][:size]
            if (solved >= 0).all() and abs(solved.sum() - 1) < 1e-6:
                w = np.zeros(n)
                w[chosen] = solved / solved.sum()
                best = min(best, w, key=lambda v: v @ gram @ v)
    return best


def fit_weights(rows: DataFrame, members: list[str]) -> DataFrame:
    """``model``, ``weight``, ``rmspe`` and ``blend_rmspe``: the blend of the member columns of ``rows``
    with the lowest RMSPE.  As the weights sum to 1, the blend's relative error is the
    weighted sum of the members' errors, and one aggregate of their products has all that is needed."""
    off = {m: (F.col("target") - F.col(m)) / F.col("target") for m in members}
    products = rows.where(usable()).agg(*[F.avg(off[a] * off[b]) for a in members for b in members]).first()
    spark = rows.sparkSession
    schema = "model string, weight double, rmspe double, blend_rmspe double"
    if products[0] is None:
        return spark.createDataFrame([], schema)
    gram = np.array(products, dtype="float64").reshape(len(members), -1)
    weights = lowest_on_simplex(gram)
    lowest = float(np.sqrt(weights @ gram @ weights))
    return spark.createDataFrame([(m, float(w), float(np.sqrt(gram[i, i])), lowest)
                                  for i, (m, w) in enumerate(zip(members, weights))], schema)


class RmspeEvaluator(Evaluator):
    """RMSPE as a ``pyspark.ml`` evaluator (smaller is better).  Rows with a zero or
    missing label are left out; a weighted regression evaluator with weights 1/y^2
    would divide by the weight sum and is not RMSPE."""

    def __init__(self, labelCol: str = "target", predictionCol: str = "prediction"):
        super().__init__()
        self.labelCol = labelCol
        self.predictionCol = predictionCol

    def _evaluate(self, dataset: DataFrame) -> float:
        ok = dataset.where(usable(self.labelCol))
        return ok.agg(rmspe(self.labelCol, self.predictionCol)).first()[0]

    def isLargerBetter(self) -> bool:
        return False
