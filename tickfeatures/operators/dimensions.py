"""Small dimension tables: the stock vocabulary and the stock clusters.

Both have one row per stock, so they are bounded by the number of listed stocks,
not by the number of ticks.  ``bounded_broadcast`` checks that bound before hinting a
broadcast and otherwise leaves the join strategy to the optimizer (AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension table that is broadcast by hint.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if has_few_rows(df, max_rows) else df


def has_few_rows(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts no more than one beyond them."""
    return df.limit(max_rows + 1).count() <= max_rows


def stock_vocabulary(book: DataFrame) -> DataFrame:
    """``(stock_id, stock_id_idx)``: the distinct stocks of the book numbered 0, 1, 2, ...
    in ascending id order, so the index preserves the order of ids.

    The distinct step runs with partial aggregation; only the distinct stock ids (one
    row per stock) reach the single ordered window that numbers them.
    """
    stocks = book.select("stock_id").where(F.col("stock_id").isNotNull()).distinct()
    w = Window.orderBy("stock_id")
    return stocks.select("stock_id", (F.row_number().over(w) - 1).cast("int").alias("stock_id_idx"))


def index_stocks(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Adds ``stock_id_idx``; NULL for a stock outside the vocabulary."""
    return df.join(bounded_broadcast(vocabulary), "stock_id", "left")
