"""A linear volatility model that minimises squared percentage error."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfeatures.functions.stats import rmspe

RV, MARKET_RV = "rv_clean", "market_rv"


def with_market_mean(rv: DataFrame) -> DataFrame:
    """Adds the mean volatility of all stocks at the same time id."""
    return rv.withColumn(MARKET_RV, F.avg(RV).over(Window.partitionBy("time_id")))


@dataclass
class LinearModel:
    """``constant`` is the best forecast where an input is missing; without any training row
    it is None, and so are all forecasts."""

    inputs: list[str]
    intercept: float | None
    coefficients: list[float]
    constant: float | None
    n: int
    error: float | None

    def forecast(self) -> Column:
        value = F.lit(self.intercept).cast("double")
        for name, coefficient in zip(self.inputs, self.coefficients):
            value = value + F.lit(coefficient) * F.col(name)
        return F.coalesce(value, F.lit(self.constant).cast("double"))

    def described(self, spark: SparkSession) -> DataFrame:
        """One row: the coefficients, the number of training rows and their RMSPE."""
        values = [self.intercept, *self.coefficients, self.constant, self.n, self.error]
        names = ["intercept double", *[f"{name} double" for name in self.inputs], "constant double", "n long", "rmspe double"]
        return spark.createDataFrame([values], ", ".join(names))


def fit_relative(rows: DataFrame, inputs: list[str], target: str = "target") -> LinearModel:
    """Least squares with the weight 1 / target^2.  Rows without all inputs take no part."""
    rows = rows.select(target, *inputs).dropna().persist()
    n, constant = rows.agg(F.count(F.lit(1)), F.try_divide(F.sum(1 / F.col(target)), F.sum(F.pow(target, F.lit(-2))))).first()
    if not n:
        return LinearModel(inputs, None, [0.0] * len(inputs), None, 0, None)
    weighted = VectorAssembler(inputCols=inputs, outputCol="inputs").transform(rows.withColumn("weight", F.pow(target, F.lit(-2))))
    fitted = LinearRegression(featuresCol="inputs", labelCol=target, weightCol="weight", solver="normal").fit(weighted)
    model = LinearModel(inputs, fitted.intercept, [float(c) for c in fitted.coefficients], constant, n, None)
    model.error = rows.select(rmspe(F.col(target), model.forecast())).first()[0]
    rows.unpersist()
    return model
