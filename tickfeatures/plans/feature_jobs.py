"""Feature jobs.  Each takes ``(spark, data_dir)``, reads the tables of that folder and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import finite
from tickfeatures.operators.bucket_stats import bucket_aggregates, rv_change, tail_prefix
from tickfeatures.operators.context import (
    CLUSTER_COLUMNS,
    context_stats,
    with_clusters,
    cluster_means,
)
from tickfeatures.operators.dimensions import bounded_broadcast, index_stocks, stock_vocabulary
from tickfeatures.operators.ordered import chunk_width, second_partials, tick_series
from tickfeatures.operators.series import BOOK, TRADE, TickKind
from tickfeatures.plans import features as feats
from tickfeatures.plans import tables
from tickfeatures.session import job_dir
from tickfeatures.sources.sinks import write_table
from tickfeatures.sources.tables import MarketTables

K = list(BUCKET_KEYS)


def bucket_wap1_rv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot count and level-1 realized volatility of every training bucket."""
    return feats.wap1_rv(MarketTables(spark, data_dir).book_train)


def book_tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted prices, returns, spreads and volumes of every distinct book snapshot."""
    ticks = tick_series(MarketTables(spark, data_dir).book_train, BOOK)
    return ticks.select(*K, "seconds_in_bucket", "seq", "wap1", "wap2", "log_return_wap1",
                        "log_return_wap2", "wap_balance", "price_spread1", "price_spread2",
                        "bid_spread", "ask_spread", "bid_ask_spread", "total_volume",
                        "volume_imbalance", "segment")


def trade_tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts, returns, price per order and gaps between trades of every distinct trade.
    An infinite price is shown as stored; what would be computed from it is NULL."""
    trades = MarketTables(spark, data_dir).raw("trade_train")
    ticks = tick_series(trades.withColumn("price", F.when(~F.isnan("price"), F.col("price"))), TRADE)
    derived = {c: finite(c).alias(c) for c in ("amount", "log_return", "size_div_order_count")}
    return ticks.select(*K, "seconds_in_bucket", "seq", "price", "size", "order_count", derived["amount"],
                        derived["log_return"], derived["size_div_order_count"], "seconds_diff", "segment")


def _whole_stats(ticks: DataFrame, kind: TickKind) -> DataFrame:
    partials = second_partials(ticks, kind)
    return bucket_aggregates(partials, kind, tails=(), segment_series=())


def book_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39 whole-bucket book statistics of every training bucket."""
    agg = _whole_stats(MarketTables(spark, data_dir).book_train, BOOK)
    return agg.select(*K, *BOOK.feature_names())


def trade_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 whole-bucket trade statistics of every bucket with trades, NULL set to 0."""
    agg = _whole_stats(MarketTables(spark, data_dir).trade_train, TRADE)
    return agg.select(*K, *[F.coalesce(F.col(c), F.lit(0)).cast(agg.schema[c].dataType).alias(c)
                            for c in TRADE.feature_names()])


def _tail_stats(ticks: DataFrame, kind: TickKind, fill: bool, length: int = 300) -> DataFrame:
    width = chunk_width((length,))
    partials = second_partials(ticks, kind, width=width)
    agg = bucket_aggregates(partials, kind, tails=(length,), segment_series=(), width=width)
    start = 600 - length
    names = kind.feature_names(tail_prefix(kind.prefix, length))
    present = agg.where(F.col(f"_tail_{start}_rows") > 0)
    if not fill:
        return present.select(*K, *names)
    return present.select(*K, *[F.coalesce(F.col(c), F.lit(0)).cast(agg.schema[c].dataType).alias(c)
                                for c in names])


def book_tail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39 book statistics over the last 300 seconds of each bucket that has such ticks."""
    return _tail_stats(MarketTables(spark, data_dir).book_train, BOOK, fill=False)


def trade_tail_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 trade statistics over the last 300 seconds, NULL set to 0."""
    return _tail_stats(MarketTables(spark, data_dir).trade_train, TRADE, fill=True)


def _half_rv(ticks: DataFrame, kind: TickKind, source: str, series: tuple[str, ...]) -> DataFrame:
    partials = second_partials(ticks, kind, spec=())
    rv = [F.sqrt(F.sum(f"{s}__q")).alias(f"rv{i + 1}") for i, s in enumerate(series)]
    if len(series) == 1:
        rv.append(F.lit(None).cast("double").alias("rv2"))
    return (partials.groupBy(*K, "segment")
            .agg(F.sum("_rows").cast("long").alias("n_rows"), *rv)
            .select(F.lit(source).alias("source"), *K, "segment", "n_rows", "rv1", "rv2"))


def half_bucket_rv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized volatility of each half (segment) of every bucket, book and trades."""
    t = MarketTables(spark, data_dir)
    book = _half_rv(t.book_train, BOOK, "book", ("log_return_wap1", "log_return_wap2"))
    trade = _half_rv(t.trade_train, TRADE, "trade", ("log_return",))
    return book.unionByName(trade)


def _rv_change(ticks: DataFrame, kind: TickKind, series: tuple[str, ...]) -> DataFrame:
    partials = second_partials(ticks, kind, spec=())
    per_bucket = bucket_aggregates(partials, kind, spec=(), tails=(), segment_series=series)
    changed = rv_change(per_bucket, kind, series, ticks=ticks)
    names = [f"{kind.prefix}_{s}_rv_{k}" for s in series for k in ("diff", "pct_change")]
    return changed.where(F.col("_seg_1_rows") > 0).select(*K, *names)


def book_rv_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-half minus first-half book volatility, and its ratio, per bucket."""
    return _rv_change(MarketTables(spark, data_dir).book_train, BOOK,
                      ("log_return_wap1", "log_return_wap2"))


def trade_rv_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-half minus first-half trade volatility, and its ratio, per bucket."""
    return _rv_change(MarketTables(spark, data_dir).trade_train, TRADE, ("log_return",))


def book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 82 book features of every training bucket."""
    return feats.book_features(MarketTables(spark, data_dir).book_train)


def trade_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46 trade features of every training bucket with trades."""
    return feats.trade_features(MarketTables(spark, data_dir).trade_train)


def bucket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 128 features of every training bucket of the stocks that have targets."""
    t = MarketTables(spark, data_dir)
    stocks = t.train_targets.select("stock_id").distinct()
    book = t.book_train.join(bounded_broadcast(stocks), "stock_id", "left_semi")
    trades = t.trade_train.join(bounded_broadcast(stocks), "stock_id", "left_semi")
    return feats.bucket_features(book, trades)


def restrict_ticks_to_target_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book snapshots, as stored, of exactly the stocks named by the training targets."""
    t = MarketTables(spark, data_dir)
    stocks = t.raw("train_targets").select("stock_id").distinct()
    return t.raw("book_train").join(bounded_broadcast(stocks), "stock_id", "left_semi")


def training_keyed(t: MarketTables) -> DataFrame:
    keys = tables.labelled_rows(t.train_targets)
    return tables.keyed_features(keys, t.book_train, t.trade_train)


def time_context_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per time id: mean, std and skew across stocks of eight volatility features."""
    return context_stats(training_keyed(MarketTables(spark, data_dir)), "time_id")


def stock_context_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: mean, std and skew across time of eight volatility features."""
    return context_stats(training_keyed(MarketTables(spark, data_dir)), "stock_id")


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete 176-feature training table: keys, target, bucket and context features."""
    keyed = training_keyed(MarketTables(spark, data_dir)).persist()
    ctx = tables.context_table(keyed)
    return ctx.select(*tables.KEY_COLUMNS, "target", *tables.CONTEXT_FEATURES)


def _clusters(t: MarketTables) -> tuple[DataFrame, list[int]]:
    clusters = bounded_broadcast(t.stock_clusters.dropDuplicates(["stock_id"]))
    values = sorted(r[0] for r in clusters.select("cluster").distinct().collect())
    return clusters, values


def cluster_means_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per time id, the mean of nine liquidity and volatility features within each
    stock cluster, one column per (feature, cluster)."""
    t = MarketTables(spark, data_dir)
    clusters, values = _clusters(t)
    return cluster_means(training_keyed(t), clusters, values, CLUSTER_COLUMNS)


def cluster_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their cluster and every cluster's per-time means."""
    t = MarketTables(spark, data_dir)
    clusters, values = _clusters(t)
    keyed = training_keyed(t).persist()
    return with_clusters(keyed, clusters, values, CLUSTER_COLUMNS)


def stock_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense index of the book's stocks for every stock named by targets or requests."""
    t = MarketTables(spark, data_dir)
    named = (t.train_targets.select("stock_id")
             .unionByName(t.test_requests.select("stock_id")).distinct())
    return index_stocks(named, stock_vocabulary(t.book_train)).select("stock_id", "stock_id_idx")


def tree_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, target and the 104 tree features of every labelled bucket."""
    t = MarketTables(spark, data_dir)
    return tables.tree_table(training_keyed(t).persist(), stock_vocabulary(t.book_train))


def scoring_keyed(t: MarketTables) -> DataFrame:
    keys = tables.request_rows(t.test_requests)
    return tables.keyed_features(keys, t.book("test"), t.trades("test"))


def tree_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys and the 104 tree features built from the test ticks; the context is
    computed over the requests of the batch."""
    t = MarketTables(spark, data_dir)
    return tables.tree_table(scoring_keyed(t).persist(), stock_vocabulary(t.book_train),
                             with_target=False)


def load_train_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels with declared types, written as a table with one row per bucket."""
    t = MarketTables(spark, data_dir)
    labels = tables.labelled_rows(t.raw("train_targets")).select("row_id", "stock_id", "time_id", "target")
    return write_table(labels, job_dir(spark, "train_targets"))


def load_test_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with declared types, one row per request."""
    return tables.request_rows(MarketTables(spark, data_dir).test_requests)


def tail_rv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 volatility over trailing windows of 100 to 500 seconds of each bucket."""
    spec = (("log_return_wap1", ("rv",)),)
    lengths = (100, 200, 300, 400, 500)
    partials = second_partials(MarketTables(spark, data_dir).book_train, BOOK, spec=spec)
    agg = bucket_aggregates(partials, BOOK, spec=spec, tails=lengths, segment_series=())
    return agg.select(*K, *[f"{tail_prefix('book', n)}_log_return_wap1_rv" for n in lengths])
