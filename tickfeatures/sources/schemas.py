"""Declared schemas of the tick, label, request and cluster tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOK_PRICE_COLUMNS = ("bid_price1", "ask_price1", "bid_price2", "ask_price2")
BOOK_SIZE_COLUMNS = ("bid_size1", "ask_size1", "bid_size2", "ask_size2")

BOOK_SCHEMA = StructType(
    [
        StructField("stock_id", LongType()),
        StructField("time_id", IntegerType()),
        StructField("seconds_in_bucket", IntegerType()),
        *[StructField(c, DoubleType()) for c in BOOK_PRICE_COLUMNS],
        *[StructField(c, LongType()) for c in BOOK_SIZE_COLUMNS],
        StructField("seq", LongType()),
    ]
)

TRADE_SCHEMA = StructType(
    [
        StructField("stock_id", LongType()),
        StructField("time_id", IntegerType()),
        StructField("seconds_in_bucket", IntegerType()),
        StructField("price", DoubleType()),
        StructField("size", LongType()),
        StructField("order_count", LongType()),
        StructField("seq", LongType()),
    ]
)

TARGET_SCHEMA = StructType(
    [
        StructField("stock_id", LongType()),
        StructField("time_id", IntegerType()),
        StructField("target", DoubleType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("stock_id", LongType()),
        StructField("time_id", IntegerType()),
        StructField("row_id", StringType()),
    ]
)

CLUSTER_SCHEMA = StructType(
    [
        StructField("stock_id", LongType()),
        StructField("cluster", IntegerType()),
    ]
)

SCHEMAS = {
    "book_train": BOOK_SCHEMA,
    "book_test": BOOK_SCHEMA,
    "trade_train": TRADE_SCHEMA,
    "trade_test": TRADE_SCHEMA,
    "train_targets": TARGET_SCHEMA,
    "test_requests": REQUEST_SCHEMA,
    "stock_clusters": CLUSTER_SCHEMA,
}

# Columns whose NaN values mean "missing" and are read as NULL.
PRICE_COLUMNS = {
    "book_train": BOOK_PRICE_COLUMNS,
    "book_test": BOOK_PRICE_COLUMNS,
    "trade_train": ("price",),
    "trade_test": ("price",),
    "train_targets": ("target",),
}
