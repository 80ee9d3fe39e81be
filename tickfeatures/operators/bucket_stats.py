"""Bucket statistics from per-second partial moments.

``bucket_aggregates`` groups the output of ``second_partials`` by bucket and emits,
in one aggregation, the whole-bucket statistics, the statistics of each trailing
window and the volatility of each half-bucket segment.  The input is already
partitioned by bucket, so this adds no shuffle.  Trailing windows and halves select
whole chunks, which is exact because chunk boundaries fall on their start seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import BUCKET_SECONDS
from tickfeatures.operators.ordered import CHUNK, PARTIAL_SECONDS, _p
from tickfeatures.operators.series import TickKind

SEGMENTS = (-1, 0, 1)
# Width of the ranges of time ids in which a stock's buckets are put in order.
TIMES_TOGETHER = 5_000


def _q(name: str) -> str:
    return f"`{name}`"


def _stat_sql(kind: TickKind, series: str, stat: str, cond: str | None) -> str:
    """SQL text of one statistic over the per-chunk partials (optionally under ``cond``).

    Built as text so that each output column costs one expression parse instead of
    many driver-to-JVM calls while the plan is assembled.
    """
    def m(e: str) -> str:
        return e if cond is None else f"CASE WHEN {cond} THEN {e} END"

    if stat == "count":
        return f"sum({m('_rows')})"
    n, s = _q(_p(series, "n")), _q(_p(series, "s"))
    if stat == "sum":
        return f"sum({m(s)})"
    if stat == "mean":
        return f"CAST(try_divide(sum({m(s)}), sum({m(n)})) AS DOUBLE)"
    if stat == "std":
        c, m2 = _q(_p(series, "c")), _q(_p(series, "m2"))
        sd = f"CAST({s} AS DOUBLE)"
        # Sum of squared deviations from the constant c, exact by parts:
        # sum_i [m2_i + n_i (mean_i - c)^2] = sum_x (x - c)^2.
        shifted = f"({m2} + CASE WHEN {n} > 0 THEN {n} * power({sd} / {n} - {c}, 2) ELSE 0.0 END)"
        total_n = f"sum({m(n)})"
        mean = f"try_divide(sum({m(sd)}), {total_n})"
        m2_total = f"sum({m(shifted)}) - {total_n} * power({mean} - max({m(c)}), 2)"
        return f"CASE WHEN {total_n} >= 2 THEN sqrt(greatest({m2_total}, 0.0) / ({total_n} - 1)) END"
    if stat == "max_sub_min":
        return f"max({m(_q(_p(series, 'mx')))}) - min({m(_q(_p(series, 'mn')))})"
    if stat == "abs_sum":
        return f"sum({m(_q(_p(series, 'a')))})"
    if stat == "rv":
        return f"sqrt(sum({m(_q(_p(series, 'q')))}))"
    raise ValueError(f"unknown statistic {stat!r} for {series!r}")


def _typed(kind: TickKind, series: str, stat: str, e: str) -> str:
    if stat == "count" or (series in kind.integral and stat in ("sum", "abs_sum", "max_sub_min")):
        return f"CAST({e} AS BIGINT)"
    return f"CAST({e} AS DOUBLE)"


def tail_prefix(prefix: str, last_seconds: int, bucket_seconds: int = BUCKET_SECONDS) -> str:
    """Trailing-window prefix, named by the window's start offset (600 - length)."""
    return f"{prefix}_last_{bucket_seconds - last_seconds}"


def bucket_aggregates(
    partials: DataFrame,
    kind: TickKind,
    spec=None,
    tails: tuple[int, ...] = (300,),
    segment_series: tuple[str, ...] | None = None,
    keys=BUCKET_KEYS,
    bucket_seconds: int = BUCKET_SECONDS,
    width: int = PARTIAL_SECONDS,
) -> DataFrame:
    """One row per bucket: whole-bucket, trailing-window and half-bucket statistics.

    * ``{prefix}_{series}_{stat}`` over every distinct tick of the bucket.
    * for each length L in ``tails``, ``{prefix}_last_{600-L}_{series}_{stat}`` over
      ticks with ``seconds_in_bucket >= 600 - L`` (no upper bound); all NULL,
      including the count, when that window has no tick.  ``_tail_{start}_rows``
      holds the window's row count.
    * for differenced series, ``_seg_{k}_rows`` and ``_seg_{k}_{series}_rv`` for the
      segments -1, 0 and 1 (the two halves of the bucket and out-of-range seconds).

    ``width`` is that of the chunks of ``partials``; ``chunk_width`` finds one that fits ``tails``.
    """
    spec = kind.spec if spec is None else spec
    segment_series = tuple(kind.differenced_names) if segment_series is None else segment_series
    cols: list[Column] = []
    for series, stats in spec:
        for stat in stats:
            cols.append(F.expr(_typed(kind, series, stat, _stat_sql(kind, series, stat, None)))
                        .alias(f"{kind.prefix}_{series}_{stat}"))
    for length in tails:
        start = bucket_seconds - length
        if start % width:
            raise ValueError(f"trailing windows must start on a multiple of {width} seconds")
        cond = f"{CHUNK} >= {start}"
        rows = f"CAST(coalesce(sum(CASE WHEN {cond} THEN _rows END), 0) AS BIGINT)"
        cols.append(F.expr(rows).alias(f"_tail_{start}_rows"))
        p = tail_prefix(kind.prefix, length, bucket_seconds)
        for series, stats in spec:
            for stat in stats:
                e = _typed(kind, series, stat, _stat_sql(kind, series, stat, cond))
                cols.append(F.expr(f"CASE WHEN {rows} > 0 THEN {e} END").alias(f"{p}_{series}_{stat}"))
    for k in SEGMENTS if segment_series else ():
        cond = f"segment = {k}"
        cols.append(F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN _rows END), 0) AS BIGINT)")
                    .alias(f"_seg_{k}_rows"))
        for series in segment_series:
            cols.append(F.expr(f"sqrt(sum(CASE WHEN {cond} THEN {_q(_p(series, 'q'))} END))")
                        .alias(f"_seg_{k}_{series}_rv"))
    return partials.groupBy(*keys).agg(*cols)


def rv_change(per_bucket: DataFrame, kind: TickKind, series: tuple[str, ...] | None = None,
              within_bucket: bool = False, ticks: DataFrame | None = None) -> DataFrame:
    """Adds ``{prefix}_{series}_rv_diff`` and ``_rv_pct_change`` for the second half.

    The second half's volatility is compared with the group just before it, in the
    order (time_id, segment -1, 0, 1) within the stock: the same bucket's first half
    (else its out-of-range group), otherwise the last group of the stock's previous
    bucket.  ``within_bucket=True`` never looks at another bucket and gives NULL
    instead.  Both values are NULL for buckets without a second-half group.

    A stock's buckets are put in order within ranges of time ids (see ``_in_ranges``).  ``ticks``, if
    given, are the rows that the buckets were made from: their keys are quicker to read.
    """
    series = tuple(kind.differenced_names) if series is None else series
    names = per_bucket.columns
    if not within_bucket:
        per_bucket = _in_ranges(per_bucket, per_bucket if ticks is None else ticks)
    w = Window.partitionBy("stock_id", "_range").orderBy("time_id")
    exists = {k: F.col(f"_seg_{k}_rows") > 0 for k in SEGMENTS}
    out = []
    for s in series:
        h = {k: F.col(f"_seg_{k}_{s}_rv") for k in SEGMENTS}
        last_group = F.when(exists[1], h[1]).when(exists[0], h[0]).otherwise(h[-1])
        prev = F.when(exists[0], h[0]).when(exists[-1], h[-1])
        if not within_bucket:
            prev = F.when(exists[0] | exists[-1], prev).otherwise(F.lag(last_group).over(w))
        out.append(F.when(exists[1], h[1] - prev).alias(f"{kind.prefix}_{s}_rv_diff"))
        out.append(F.when(exists[1], (h[1] - prev) / (prev + F.lit(1e-6))).alias(f"{kind.prefix}_{s}_rv_pct_change"))
    if within_bucket:
        return per_bucket.select(*names, *out)
    return per_bucket.select(*names, "_is_guest", *out).where(~F.col("_is_guest")).drop("_is_guest")


def _in_ranges(per_bucket: DataFrame, ticks: DataFrame) -> DataFrame:
    """The buckets with ``_range``, the range of ``TIMES_TOGETHER`` time ids that they lie in.

    The last bucket of each range is also a guest (``_is_guest``) in the stock's next range, where
    it comes first: every bucket then has its predecessor in its own range, and a stock's
    buckets are spread over as many tasks as it has ranges.
    """
    own = F.floor(F.col("time_id") / F.lit(TIMES_TOGETHER))
    ends = ticks.groupBy("stock_id", own.alias("_own")).agg(F.max("time_id").alias("time_id"))
    following = F.lead("_own").over(Window.partitionBy("stock_id").orderBy("_own"))
    ends = ends.select("stock_id", "time_id", following.alias("_next")).where("_next is not null")
    placed = per_bucket.join(ends, list(BUCKET_KEYS), "left")
    return placed.withColumn("_range", F.explode(F.array_compact(F.array(own, F.col("_next"))))).withColumn(
        "_is_guest", F.col("_range") != own)
