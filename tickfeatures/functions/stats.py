"""Aggregate expressions with the exact definitions the features and metrics need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfeatures.functions.columns import col


def adjusted_skew(c: str | Column) -> Column:
    """Bias-adjusted sample skewness G1 = sqrt(n(n-1))/(n-2) * m3 / m2^1.5.

    NULL for fewer than three values and 0 for constant input.  Spark's ``skewness``
    is the population form (and NULL for constant input), so it is rescaled here.
    """
    x = col(c)
    n = F.count(x)
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.var_pop(x) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def rmspe(y: str | Column, p: str | Column) -> Column:
    """Root mean squared percentage error sqrt(mean(((y - p) / y)^2)) as an aggregate."""
    yy, pp = col(y), col(p)
    return F.sqrt(F.avg(F.pow(F.try_divide(yy - pp, yy), 2)))


def rmse(y: str | Column, p: str | Column) -> Column:
    """Root mean squared error as an aggregate."""
    yy, pp = col(y), col(p)
    return F.sqrt(F.avg(F.pow(yy - pp, 2)))
