"""Streaming jobs: bucket volatility and bucket features kept up to date from tick
streams, resuming from saved progress after a stop."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from tickfeatures.operators.dimensions import bounded_broadcast
from tickfeatures.session import stable_job_dir
from tickfeatures.sources.tables import MarketTables, table_path
from tickfeatures.streaming.bucket_store import BucketStore, run_stream


def maintain_wap1_rv(spark: SparkSession, book_source: str, store_dir: str) -> DataFrame:
    """Runs the book stream until no new input is left and returns the per-bucket
    snapshot count and level-1 volatility of everything received so far."""
    store = BucketStore(spark, store_dir, profile="wap1_rv")
    run_stream(store, "book", book_source).awaitTermination()
    return store.wap1_rv()


def maintain_bucket_features(spark: SparkSession, book_source: str, trade_source: str,
                             store_dir: str) -> BucketStore:
    """Runs the book and trade streams until no new input is left; the returned store
    serves the current 128 bucket features."""
    store = BucketStore(spark, store_dir, profile="features")
    run_stream(store, "book", book_source).awaitTermination()
    run_stream(store, "trade", trade_source).awaitTermination()
    return store


def stream_bucket_rv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 realized volatility per bucket maintained from book_train read as a stream."""
    store_dir = stable_job_dir(spark, "stream_bucket_rv", data_dir)
    return maintain_wap1_rv(spark, table_path(data_dir, "book_train"), store_dir)


def stream_bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 bucket features maintained from book_train and trade_train read as
    streams, for the stocks that have training targets."""
    store_dir = stable_job_dir(spark, "stream_bucket_features", data_dir)
    store = maintain_bucket_features(spark, table_path(data_dir, "book_train"),
                                     table_path(data_dir, "trade_train"), store_dir)
    stocks = MarketTables(spark, data_dir).train_targets.select("stock_id").distinct()
    return store.bucket_features().join(bounded_broadcast(stocks), "stock_id", "left_semi")


__all__ = ["maintain_wap1_rv", "maintain_bucket_features", "stream_bucket_rv", "stream_bucket_features"]
