"""Ordered tick series without putting a whole bucket into one task.

Returns and gaps compare each tick with the previous tick of its bucket, ordered by
``seconds_in_bucket`` then ``seq``.  A window partitioned by the bucket alone would
send a hot bucket (a liquid stock can hold a large share of all ticks) to a single
task, so the ordered work is split in two levels:

1. ticks are hash-partitioned by bucket and ``PARTIAL_SECONDS``-wide chunk of
   ``seconds_in_bucket``, and a window ordered by ``(seconds_in_bucket, seq)``
   computes every difference *inside* a chunk and drops repeated ``seq`` rows
   (copies are adjacent in that order);
2. a per-chunk summary (row count, partial moments, first and last level of every
   differenced series) is aggregated without a further shuffle, and a window over
   the bucket's *chunks* -- at most one row per chunk, 6 for a whole bucket --
   supplies the difference of each chunk's first tick against the last tick of the
   previous chunk.  That boundary value is folded into the chunk's partial moments.

Chunks are aligned with the half-bucket boundary and with every trailing-window
start, so half and tail statistics combine whole chunks.  The big tick shuffle
happens once and moves stored columns only; everything after it moves per-chunk rows.
A chunk's row is as wide as some ten ticks, so chunks are as wide as the trailing windows allow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import BUCKET_SECONDS, segment
from tickfeatures.operators.series import SECONDS, SEQ, TickKind

# Partial columns per series: n (non-NULL count), s (sum), m2 (sum of squared
# deviations from the second's mean), mn/mx (extremes), a (sum of |x|), q (sum of x^2),
# c (a per-bucket shift that keeps the variance combination numerically stable: the mean of the
# last chunk with values.  It lies in the bucket and in every trailing window that has values, so
# it is never far from their mean by their own spread, whatever ticks came before the window).
# All are plain sums, counts and extremes, so the aggregation stays code-generated.
PARTIALS = ("n", "s", "m2", "mn", "mx", "a", "q")

# Width of bars, and of the chunks where a trailing window starts between those below.
CHUNK_SECONDS = 10
# Width of the second ranges that split a bucket; divides 300 and the usual tail starts.
PARTIAL_SECONDS = 100
CHUNK = "_chunk"


def chunk_of(seconds: str = SECONDS, width: int = CHUNK_SECONDS) -> Column:
    """Start second of the chunk holding ``seconds`` (floor to a multiple of width)."""
    return (F.floor(F.col(seconds) / F.lit(width)) * F.lit(width)).cast("int")


def chunk_width(tails: Iterable[int], bucket_seconds: int = BUCKET_SECONDS) -> int:
    """The width of chunks that trailing windows of these lengths can be put together from."""
    fits = all((bucket_seconds - length) % PARTIAL_SECONDS == 0 for length in tails)
    return PARTIAL_SECONDS if fits else CHUNK_SECONDS


def _p(series: str, part: str) -> str:
    return f"{series}__{part}"


def ordered_ticks(ticks: DataFrame, kind: TickKind, keys=BUCKET_KEYS, width: int = PARTIAL_SECONDS,
                  only_differences: bool = False) -> DataFrame:
    """Distinct-``seq`` ticks with row-local series and within-second differences.

    With ``only_differences`` the levels are worked out before the shuffle, so that it moves them
    instead of the stored columns, if the caller uses no other series.

    Differenced series are NULL on the first tick of each chunk (``_first`` is true
    there); ``tick_series`` and ``second_partials`` complete them across chunks.
    """
    keys = list(keys)
    levels = kind.differenced()
    w = Window.partitionBy(*keys, CHUNK).orderBy(SECONDS, SEQ)
    stored = ticks.select(*keys, chunk_of(width=width).alias(CHUNK), SECONDS, SEQ, *kind.raw_columns)
    with_levels = ["*", *[e.alias(f"_lv_{n}") for n, e in levels.items()]]
    if only_differences:
        base = stored.select(*with_levels).repartition(*keys, CHUNK)
    else:
        base = stored.repartition(*keys, CHUNK).select(*with_levels)
    lagged = base.select(
        "*",
        F.lag(SEQ).over(w).alias("_prev_seq"),
        *[F.lag(f"_lv_{n}").over(w).alias(f"_lp_{n}") for n in levels],
    )
    kept = lagged.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(SEQ)))
    rows = kind.row_series()
    return kept.select(
        *keys,
        CHUNK,
        SECONDS,
        SEQ,
        *[c for c in kind.raw_columns if c not in rows],
        *[e.alias(n) for n, e in rows.items()],
        *[F.col(f"_lv_{n}") for n in levels],
        *[(F.col(f"_lv_{n}") - F.col(f"_lp_{n}")).alias(n) for n in levels],
        F.col("_prev_seq").isNull().alias("_first"),
    )


def _needed_partials(kind: TickKind, spec) -> dict[str, set[str]]:
    need: dict[str, set[str]] = {}
    for series, stats in spec:
        if series not in kind.series_names:
            continue
        parts = need.setdefault(series, set())
        for stat in stats:
            if stat in ("mean",):
                parts |= {"n", "s"}
            elif stat == "std":
                parts |= {"n", "s", "m2"}
            elif stat == "sum":
                parts |= {"n", "s"}
            elif stat == "max_sub_min":
                parts |= {"mn", "mx"}
            elif stat == "abs_sum":
                parts |= {"a"}
            elif stat == "rv":
                parts |= {"q"}
    # Half-bucket and tail volatility always need the squared sums of differenced series.
    for series in kind.differenced_names:
        need.setdefault(series, set()).add("q")
    return need


def second_partials(ticks: DataFrame, kind: TickKind, spec=None, keys=BUCKET_KEYS,
                    width: int = PARTIAL_SECONDS) -> DataFrame:
    """One row per (bucket, chunk of ``width`` seconds) with partial moments of every series.

    The partials of differenced series include the boundary difference against the
    previous chunk of the bucket, so combining the rows of a bucket (or of any set
    of its chunks) gives exact bucket statistics.  Columns: keys, ``_chunk`` (the
    chunk's first second),
    ``segment``, ``_rows`` and ``{series}__{n,s,m2,mn,mx,a,q,c}`` as needed, plus
    ``_b_{series}`` (the boundary difference) for differenced series.
    """
    keys = list(keys)
    spec = kind.spec if spec is None else spec
    need = _needed_partials(kind, spec)
    levels = list(kind.differenced_names)
    ordered = ordered_ticks(ticks, kind, keys, width, only_differences=set(need) <= set(levels))
    # Squared deviations inside a second are summed around the second's first value,
    # a constant of the group that keeps the sums small (no cancellation) and lets the
    # aggregation use plain sums.  The running first() shares the tick window's
    # partitioning and order, so it adds no shuffle or sort.
    shifted = [s for s, parts in need.items() if "m2" in parts and s not in levels]
    if shifted:
        w_second = Window.partitionBy(*keys, CHUNK).orderBy(SECONDS, SEQ)
        ordered = ordered.select("*", *[F.first(s, ignorenulls=True).over(w_second).alias(f"_x0_{s}")
                                        for s in shifted])

    # Aggregates are written as SQL text: one expression parse per column instead of
    # many driver-to-JVM calls while the plan is assembled.
    aggs: list[Column] = [F.expr("count(1)").alias("_rows")]
    for series, parts in need.items():
        x = f"`{series}`"
        if "n" in parts:
            aggs.append(F.expr(f"count({x})").alias(_p(series, "n")))
        if "s" in parts:
            aggs.append(F.expr(f"sum({x})").alias(_p(series, "s")))
        if "m2" in parts:
            # Returns and gaps centre near zero and need no shift.
            d = f"CAST({x} - `_x0_{series}` AS DOUBLE)" if series in shifted else f"CAST({x} AS DOUBLE)"
            m2 = f"greatest(sum({d} * {d}) - try_divide(power(sum({d}), 2), count({x})), CAST(0 AS DOUBLE))"
            aggs.append(F.expr(m2).alias(_p(series, "m2")))
        if "mn" in parts:
            aggs.append(F.expr(f"min({x})").alias(_p(series, "mn")))
            aggs.append(F.expr(f"max({x})").alias(_p(series, "mx")))
        if "a" in parts:
            aggs.append(F.expr(f"sum(abs({x}))").alias(_p(series, "a")))
        if "q" in parts:
            aggs.append(F.expr(f"sum({x} * {x})").alias(_p(series, "q")))
    for n in levels:
        aggs.append(F.expr(f"min_by(`_lv_{n}`, struct({SECONDS}, {SEQ}))").alias(f"_first_{n}"))
        aggs.append(F.expr(f"max_by(`_lv_{n}`, struct({SECONDS}, {SEQ}))").alias(f"_last_{n}"))
    per_second = ordered.groupBy(*keys, CHUNK).agg(*aggs)

    # Boundary differences and the per-bucket shift, over at most one row per chunk.
    w = Window.partitionBy(*keys).orderBy(CHUNK)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    extra: list[Column] = [segment(CHUNK).alias("segment")]
    for n in levels:
        extra.append((F.col(f"_first_{n}") - F.lag(f"_last_{n}").over(w)).alias(f"_b_{n}"))
    for series, parts in need.items():
        if "m2" in parts and series not in levels:
            mean = F.try_divide(F.col(_p(series, "s")), F.col(_p(series, "n")))
            extra.append(F.last(mean, ignorenulls=True).over(whole).alias(_p(series, "c")))
    stitched = per_second.select(*keys, CHUNK, "_rows", *[c for c in per_second.columns
                                                          if c.startswith(tuple(f"{s}__" for s in need))],
                                 *extra)

    return stitched.select(*keys, CHUNK, "segment", "_rows",
                           *[F.col(f"_b_{n}") for n in levels],
                           *_folded(need, levels, kind))


def _folded(need: dict[str, set[str]], levels: list[str], kind: TickKind) -> list[Column]:
    """Partial columns with each chunk's boundary difference folded in (SQL text)."""
    out: list[Column] = []

    def col(series: str, part: str) -> str:
        return f"`{_p(series, part)}`"

    for series, parts in need.items():
        zero = "CAST(0 AS BIGINT)" if series in kind.integral else "CAST(0 AS DOUBLE)"
        exprs: dict[str, str] = {}
        if series in levels:
            b = f"`_b_{series}`"
            n, s_ = col(series, "n"), col(series, "s")
            if "n" in parts:
                exprs["n"] = f"{n} + CASE WHEN {b} IS NOT NULL THEN 1 ELSE 0 END"
            if "s" in parts:
                exprs["s"] = f"coalesce({s_}, {zero}) + coalesce({b}, {zero})"
            if "m2" in parts:
                add = (f"CASE WHEN {b} IS NOT NULL AND {n} > 0 "
                       f"THEN power({b} - try_divide({s_}, {n}), 2) * {n} / ({n} + 1) ELSE CAST(0 AS DOUBLE) END")
                exprs["m2"] = f"coalesce({col(series, 'm2')}, CAST(0 AS DOUBLE)) + {add}"
                exprs["c"] = "CAST(0 AS DOUBLE)"
            if "mn" in parts:
                exprs["mn"] = f"least({col(series, 'mn')}, {b})"
                exprs["mx"] = f"greatest({col(series, 'mx')}, {b})"
            if "a" in parts:
                exprs["a"] = f"coalesce({col(series, 'a')}, {zero}) + coalesce(abs({b}), {zero})"
            if "q" in parts:
                exprs["q"] = f"coalesce({col(series, 'q')}, {zero}) + coalesce({b} * {b}, {zero})"
        else:
            if "n" in parts:
                exprs["n"] = col(series, "n")
            if "s" in parts:
                exprs["s"] = f"coalesce({col(series, 's')}, {zero})"
            if "m2" in parts:
                exprs["m2"] = f"coalesce({col(series, 'm2')}, CAST(0 AS DOUBLE))"
                exprs["c"] = col(series, "c")
            if "mn" in parts:
                exprs["mn"] = col(series, "mn")
                exprs["mx"] = col(series, "mx")
            if "a" in parts:
                exprs["a"] = f"coalesce({col(series, 'a')}, {zero})"
            if "q" in parts:
                exprs["q"] = f"coalesce({col(series, 'q')}, {zero})"
        out += [F.expr(e).alias(_p(series, part)) for part, e in exprs.items()]
    return out


def tick_series(ticks: DataFrame, kind: TickKind, keys=BUCKET_KEYS) -> DataFrame:
    """One row per distinct ``seq`` tick with every row-local and differenced series.

    Differences inside a second come from the tick window; the first tick of each
    second takes the boundary difference from the per-second summary.
    """
    keys = list(keys)
    levels = list(kind.differenced_names)
    ordered = ordered_ticks(ticks, kind, keys)
    boundaries = second_partials(ticks, kind, spec=(), keys=keys).select(
        *keys, CHUNK, *[f"_b_{n}" for n in levels]
    )
    joined = ordered.join(boundaries, [*keys, CHUNK], "left")
    rows = kind.row_series()
    return joined.select(
        *keys,
        SECONDS,
        SEQ,
        *[c for c in kind.raw_columns if c not in rows],
        *rows.keys(),
        *[F.when(F.col("_first"), F.col(f"_b_{n}")).otherwise(F.col(n)).alias(n) for n in levels],
        segment(SECONDS).alias("segment"),
    )
