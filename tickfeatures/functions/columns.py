"""Scalar column expressions shared by the tick and bucket operators.

Every expression is a native Spark ``Column`` so it stays inside whole-stage codegen.
Missing values are SQL NULL throughout: NaN and infinities coming from the files are
turned into NULL on read, divisions use ``try_divide`` and logarithms are guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 600


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_ln(c: str | Column) -> Column:
    """Natural log, NULL for NULL or non-positive input."""
    x = col(c)
    return F.when(x > 0, F.ln(x))


def finite_div(num: Column, den: Column) -> Column:
    """Division that is NULL for a zero or NULL divisor."""
    return F.try_divide(num, den)


def weighted_price(bid_price, bid_size, ask_price, ask_size) -> Column:
    """Size-weighted mid price; each side's price is weighted by the opposite side's size."""
    bp, bs, ap, asz = (col(c) for c in (bid_price, bid_size, ask_price, ask_size))
    return finite_div(bp * asz + ap * bs, bs + asz)


def relative_spread(bid_price, ask_price) -> Column:
    """(ask - bid) / mid."""
    bp, ap = col(bid_price), col(ask_price)
    return finite_div(ap - bp, (ap + bp) / F.lit(2.0))


def segment(seconds: str | Column, bucket_seconds: int = BUCKET_SECONDS, n_segments: int = 2) -> Column:
    """Equal-width segment of the bucket: 0 .. n_segments-1, or -1 outside [0, bucket_seconds)."""
    s = col(seconds)
    width = bucket_seconds // n_segments
    return (
        F.when((s >= 0) & (s < bucket_seconds), F.floor(s / F.lit(width)).cast("int"))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def row_id(stock_id: str | Column = "stock_id", time_id: str | Column = "time_id") -> Column:
    """The text '{stock_id}-{time_id}' used as the key of a forecast."""
    return F.concat_ws("-", col(stock_id).cast("string"), col(time_id).cast("string"))
