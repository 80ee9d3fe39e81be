"""Ranges around forecasts, from how far earlier forecasts were off.

The ratios of true values to forecasts, on rows that the models had not seen, say how far
off a new forecast can be: the range between two of their order statistics holds the wanted
share of true values, whatever the model and the shape of its errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures.session import checkpoint_ready

COVERAGE = Fraction(9, 10)


def values_at_ranks(values: DataFrame, column: str, ranks: list[int]) -> list[float]:
    """The values of the given ranks, from 1, in ascending order.

    Values are split into ranges, whose sizes say which range holds a rank; only those
    ranges are put in order, one task each.
    """
    checkpoint_ready(values.sparkSession)
    # Where the ranges end is found by sampling, so they are kept as they are.
    ranges = values.select(F.col(column).alias("value")).repartitionByRange("value").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    places, before = {}, 0
    for part, n in sorted((r[0], r[1]) for r in ranges.groupBy("part").count().collect()):
        places |= {rank: (part, rank - before) for rank in ranks if before < rank <= before + n}
        before += n
    parts, in_order = {part for part, _ in places.values()}, Window.partitionBy("part").orderBy("value")
    placed = ranges.where(F.col("part").isin(*parts)).withColumn("place", F.row_number().over(in_order))
    wanted = placed.where(F.struct("part", "place").isin(*[F.struct(F.lit(p), F.lit(i)) for p, i in places.values()]))
    found = {(r.part, r.place): r.value for r in wanted.collect()}
    return [found[places[rank]] for rank in ranks]


@dataclass
class RatioRange:
    """The range of true values as multiples of their forecasts, and the share of the known
    ratios inside it; all None without any."""

    lower: float | None
    upper: float | None
    coverage: float | None

    def around(self, forecasts: DataFrame, forecast: str = "target") -> DataFrame:
        """Adds ``lower``, ``upper`` and ``coverage``."""
        return forecasts.withColumns({
            "lower": F.lit(self.lower).cast("double") * F.col(forecast),
            "upper": F.lit(self.upper).cast("double") * F.col(forecast),
            "coverage": F.lit(self.coverage).cast("double")})


def ratio_range(held_out: DataFrame, coverage: Fraction = COVERAGE, target: str = "target",
                prediction: str = "prediction") -> RatioRange:
    """The range that leaves out equal shares of ratios on both sides.  Predictions that are
    not positive have no ratio and are left out."""
    ratios = held_out.where((F.col(prediction) > 0) & F.col(target).isNotNull()).select(
        (F.col(target) / F.col(prediction)).alias("ratio"))
    n, side = ratios.count(), (1 - Fraction(coverage)) / 2
    if not n:
        return RatioRange(None, None, None)
    low, high = values_at_ranks(ratios, "ratio", [
        max(1, math.floor(side * (n + 1))), min(n, math.ceil((1 - side) * (n + 1)))])
    return RatioRange(low, high, ratios.where(F.col("ratio").between(low, high)).count() / n)
