"""Bucket feature tables: book (82 columns), trades (46) and both together (128).

Each table is one lazy plan: one hash shuffle of the ticks by (bucket, second), a
per-second pre-aggregation, one small shuffle of per-second rows by bucket, a single
fused aggregation (whole bucket, trailing window and half-bucket volatility) and a
window over each stock's bucket rows for the half-to-half change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import BUCKET_SECONDS
from tickfeatures.operators.bucket_stats import bucket_aggregates, rv_change, tail_prefix
from tickfeatures.operators.ordered import chunk_width, second_partials
from tickfeatures.operators.series import BOOK, TRADE, TickKind

DEFAULT_TAILS = (300,)

# The smallest spec: tick count and level-1 realized volatility.
WAP1_RV_SPEC = (("time_id", ("count",)), ("log_return_wap1", ("rv",)))


def change_names(kind: TickKind) -> list[str]:
    return [f"{kind.prefix}_{s}_rv_{k}" for s in kind.differenced_names
            if s.startswith("log_return") for k in ("diff", "pct_change")]


def feature_names(kind: TickKind, tails=DEFAULT_TAILS, bucket_seconds: int = BUCKET_SECONDS) -> list[str]:
    names = kind.feature_names() + change_names(kind)
    for length in tails:
        names += kind.feature_names(tail_prefix(kind.prefix, length, bucket_seconds))
    return names


BOOK_FEATURES = feature_names(BOOK)
TRADE_FEATURES = feature_names(TRADE)
BUCKET_FEATURES = BOOK_FEATURES + TRADE_FEATURES


def _aggregated(ticks: DataFrame, kind: TickKind, tails, within_bucket: bool) -> DataFrame:
    width = chunk_width(tails)
    partials = second_partials(ticks, kind, width=width)
    returns = tuple(s for s in kind.differenced_names if s.startswith("log_return"))
    per_bucket = bucket_aggregates(partials, kind, tails=tails, segment_series=returns, width=width)
    return rv_change(per_bucket, kind, returns, within_bucket=within_bucket, ticks=ticks)


def book_features(book: DataFrame, tails=DEFAULT_TAILS, within_bucket: bool = False) -> DataFrame:
    """The book features of every bucket with at least one snapshot.

    Whole-bucket statistics stay NULL where undefined; trailing-window statistics are
    all NULL for a bucket without a snapshot in the window.
    """
    agg = _aggregated(book, BOOK, tails, within_bucket)
    return agg.select(*BUCKET_KEYS, *feature_names(BOOK, tails))


def trade_features_from_aggregates(agg: DataFrame, tails=DEFAULT_TAILS, kind: TickKind = TRADE) -> DataFrame:
    """The trade feature columns from per-bucket aggregates with change columns."""
    cols: list[Column] = []
    for name in kind.feature_names():
        cols.append(F.coalesce(F.col(name), F.lit(0)).cast(agg.schema[name].dataType).alias(name))
    cols += [F.col(c) for c in change_names(kind)]
    for length in tails:
        p = tail_prefix(kind.prefix, length)
        has_rows = F.col(f"_tail_{BUCKET_SECONDS - length}_rows") > 0
        for name in kind.feature_names(p):
            filled = F.coalesce(F.col(name), F.lit(0)).cast(agg.schema[name].dataType)
            cols.append(F.when(has_rows, filled).alias(name))
    return agg.select(*BUCKET_KEYS, *cols)


def trade_features(trades: DataFrame, tails=DEFAULT_TAILS, within_bucket: bool = False,
                   kind: TickKind = TRADE) -> DataFrame:
    """The trade features of every bucket with at least one trade.

    Whole-bucket statistics are zero-filled (a one-trade bucket has std 0);
    trailing-window statistics are zero-filled where the window has trades and all
    NULL, count included, where it has none.  Change columns are never filled.
    """
    return trade_features_from_aggregates(_aggregated(trades, kind, tails, within_bucket), tails, kind)


def trade_feature_schema() -> StructType:
    """Schema of ``trade_features`` (keys and the 46 columns)."""
    integral = {f"{p}_{s}_{stat}" for p in ("trade", "trade_last_300") for s in TRADE.integral
                for stat in ("sum", "abs_sum", "max_sub_min")} | {"trade_time_id_count",
                                                                   "trade_last_300_time_id_count"}
    return StructType([StructField("stock_id", LongType()), StructField("time_id", IntegerType())]
                      + [StructField(n, LongType() if n in integral else DoubleType()) for n in TRADE_FEATURES])


def bucket_features(book: DataFrame, trades: DataFrame, tails=DEFAULT_TAILS,
                    within_bucket: bool = False) -> DataFrame:
    """Book and trade features of every bucket with book snapshots (128 columns).

    Buckets with trades but no snapshot are left out; buckets with snapshots but no
    trade carry NULL trade features.
    """
    b = book_features(book, tails, within_bucket)
    t = trade_features(trades, tails, within_bucket)
    return b.join(t, list(BUCKET_KEYS), "left")


def wap1_rv(book: DataFrame) -> DataFrame:
    """Snapshot count and level-1 realized volatility of every bucket."""
    partials = second_partials(book, BOOK, spec=WAP1_RV_SPEC)
    agg = bucket_aggregates(partials, BOOK, spec=WAP1_RV_SPEC, tails=(), segment_series=())
    return agg.select(
        *BUCKET_KEYS,
        F.col("book_time_id_count").alias("n_ticks"),
        F.col("book_log_return_wap1_rv").alias("rv"),
    )
