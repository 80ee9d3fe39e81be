"""Jobs on market data as such: order flow, usable quotes, bars, groups of stocks, and the
linear forecast that needs nothing else.

Each takes ``(spark, data_dir)``; jobs that store tables put them under the session's
shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import finite
from tickfeatures.operators.bars import tick_bars
from tickfeatures.operators.evaluation import usable
from tickfeatures.operators.linear import MARKET_RV, RV, fit_relative, with_market_mean
from tickfeatures.operators.quotes import match_quotes, order_flow, snapshot_defects, usable_snapshots
from tickfeatures.operators.series import SEQ
from tickfeatures.operators.stock_groups import cluster_profiles, correlation_profiles
from tickfeatures.plans import features as feats
from tickfeatures.plans import tables
from tickfeatures.session import job_dir, stable_job_dir
from tickfeatures.sources.schemas import BOOK_PRICE_COLUMNS
from tickfeatures.sources.sinks import write_forecasts, write_table
from tickfeatures.sources.tables import MarketTables

K = list(BUCKET_KEYS)


def trade_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bucket's effective spread and balance of buying and selling, from its trades and
    the quotes in force when they happened."""
    t = MarketTables(spark, data_dir)
    return order_flow(match_quotes(t.trade_train, t.book_train, ["price", "size"]))


def clean_book_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores usable and defective snapshots apart (``quality=usable`` and ``quality=defective``,
    the latter with their ``defects``) and returns each bucket's volatility with and without
    the defective ones."""
    book = MarketTables(spark, data_dir).raw("book_train").dropDuplicates([*K, SEQ])
    checked = book.withColumn("defects", snapshot_defects())
    quality = F.when(F.size("defects") == 0, "usable").otherwise("defective")
    stored = write_table(checked.withColumn("quality", quality), job_dir(spark, "book_snapshots"), ["quality"])
    is_usable = F.col("quality") == "usable"
    counts = stored.groupBy(*K).agg(F.count(F.lit(1)).alias("n_ticks"), F.count_if(~is_usable).alias("n_rejected"))
    prices = stored.withColumns({c: finite(c) for c in BOOK_PRICE_COLUMNS})
    rv_all = feats.wap1_rv(prices).select(*K, F.col("rv").alias("rv_all"))
    rv_clean = feats.wap1_rv(prices.where(is_usable)).select(*K, F.col("rv").alias("rv_clean"))
    return counts.join(rv_all, K, "left").join(rv_clean, K, "left")


def fit_stock_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven groups of stocks whose target volatility moves together, stored as the table of
    stock clusters that the cluster features read."""
    labels = tables.labelled_rows(MarketTables(spark, data_dir).train_targets).where(usable())
    clusters = cluster_profiles(correlation_profiles(labels))
    return write_table(clusters, stable_job_dir(spark, "stock_clusters", data_dir))


def build_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixty ten-second bars of every training bucket with usable quotes, for charts and
    models that read sequences."""
    t = MarketTables(spark, data_dir)
    return tick_bars(usable_snapshots(t.book_train), t.trade_train)


def _clean_rv(book: DataFrame) -> DataFrame:
    """Each bucket's volatility by usable quotes, and its mean over the market."""
    return with_market_mean(feats.wap1_rv(usable_snapshots(book)).select(*K, F.col("rv").alias(RV)))


def linear_rv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of a linear model of each bucket's own volatility and the market's, written as
    row_id,target CSV beside the model's coefficients: the benchmark for all other models."""
    t = MarketTables(spark, data_dir)
    labels = tables.labelled_rows(t.train_targets).where(usable())
    model = fit_relative(labels.join(_clean_rv(t.book_train), K), [RV, MARKET_RV])
    out = stable_job_dir(spark, "linear_rv", data_dir)
    write_table(model.described(spark), os.path.join(out, "coefficients"))
    requests = tables.request_rows(t.test_requests).join(_clean_rv(t.book_test), K, "left")
    return write_forecasts(requests.select("row_id", model.forecast().alias("target")), os.path.join(out, "forecast"))
