"""Report jobs: baselines, profiles, rankings and data-quality reports.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Jobs whose output is a
file (forecasts, report tables) write it under the session's shared folder and
return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import BUCKET_SECONDS, finite
from tickfeatures.operators.dimensions import bounded_broadcast, index_stocks, stock_vocabulary
from tickfeatures.operators.evaluation import usable
from tickfeatures.operators.series import SECONDS, SEQ
from tickfeatures.plans import features as feats
from tickfeatures.plans import tables
from tickfeatures.plans.feature_jobs import training_keyed
from tickfeatures.session import job_dir
from tickfeatures.sources.sinks import write_forecasts, write_table
from tickfeatures.sources.tables import MarketTables

K = list(BUCKET_KEYS)


def _unpivot(one_row: DataFrame, names: list[str], value_cols: dict[str, str]) -> DataFrame:
    """Turns a one-row frame with ``{name}{suffix}`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias("feat"),
                        *[F.col(f"`{n}{suffix}`").alias(out) for out, suffix in value_cols.items()])
               for n in names]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def naive_rv_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast file where each request's target is its own bucket's level-1 volatility
    in the test book (NULL when the bucket has no snapshot)."""
    t = MarketTables(spark, data_dir)
    requests = tables.request_rows(t.test_requests)
    stocks = requests.select("stock_id").distinct()
    rv = feats.wap1_rv(t.book("test").join(bounded_broadcast(stocks), "stock_id", "left_semi"))
    forecast = requests.join(rv, K, "left").select("row_id", F.col("rv").alias("target"))
    return write_forecasts(forecast, job_dir(spark, "naive_rv_submission"))


def stock_liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: typical spread, depth, trading activity and volatility over its book buckets."""
    t = MarketTables(spark, data_dir)
    book = feats.book_features(t.book_train).select(
        *K, "book_price_spread1_mean", "book_total_volume_mean", "book_log_return_wap1_rv")
    trades = feats.trade_features(t.trade_train).select(*K, "trade_time_id_count")
    joined = book.join(trades, K, "left")
    return joined.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg("book_price_spread1_mean").alias("mean_spread"),
        F.avg("book_total_volume_mean").alias("mean_depth"),
        F.avg("book_log_return_wap1_rv").alias("mean_rv"),
        F.avg(F.coalesce(F.col("trade_time_id_count"), F.lit(0))).alias("trades_per_bucket"),
        F.avg(F.when(F.col("trade_time_id_count").isNull(), 1.0).otherwise(0.0)).alias("no_trade_share"),
    )


def rv_quantiles_by_stock(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of bucket volatility per stock.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so a stock with very many buckets never buffers them all.
    """
    rv = feats.wap1_rv(MarketTables(spark, data_dir).book_train)
    q = F.percentile_approx("rv", [0.1, 0.5, 0.9], accuracy)
    return (rv.groupBy("stock_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("stock_id", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def most_volatile_times(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` time ids with the highest mean level-1 volatility across stocks."""
    rv = feats.wap1_rv(MarketTables(spark, data_dir).book_train)
    per_time = rv.groupBy("time_id").agg(F.avg("rv").alias("mean_rv"), F.count(F.lit(1)).alias("n_stocks"))
    best = per_time.orderBy(F.desc("mean_rv"), F.asc("time_id")).limit(top)
    w = Window.orderBy(F.desc("mean_rv"), F.asc("time_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "time_id", "mean_rv", "n_stocks")


def cross_section_rv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each bucket's volatility among the stocks of its time id (1 = largest).

    The window is per time id, so it holds one row per stock of that time id.
    """
    rv = feats.wap1_rv(MarketTables(spark, data_dir).book_train).select(*K, "rv")
    by_time = Window.partitionBy("time_id")
    ranked = Window.partitionBy("time_id").orderBy(F.desc("rv"))
    n = F.count(F.lit(1)).over(by_time)
    return rv.select(*K, "rv", n.alias("n"), F.rank().over(ranked).cast("long").alias("rank")).select(
        *K, "rv", "n", "rank",
        F.when(F.col("n") > 1, (F.col("n") - F.col("rank")) / (F.col("n") - 1)).alias("pct"),
    )


def _scored_naive(t: MarketTables) -> tuple[DataFrame, DataFrame]:
    labels = tables.labelled_rows(t.train_targets)
    rv = feats.wap1_rv(t.book_train.join(bounded_broadcast(labels.select("stock_id").distinct()), "stock_id", "left_semi"))
    scored = labels.where(usable()).join(rv, K, "inner").withColumnRenamed("rv", "prediction")
    return labels, scored


def target_rv_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: Pearson correlation of bucket volatility with the target, and the
    least-squares slope of target on volatility."""
    _, scored = _scored_naive(MarketTables(spark, data_dir))
    x, y = F.col("prediction"), F.col("target")
    ok = (F.count(F.lit(1)) >= 3) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return scored.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.corr(x, y)).alias("corr"),
        F.when(ok, F.covar_samp(x, y) / F.var_samp(x)).alias("slope"),
    )


def naive_rv_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of 'next volatility = this bucket's level-1 volatility' per stock and overall.

    ``skipped`` counts keys with a zero or missing target; the overall row counts all
    of them, including stocks with no scored row.
    """
    t = MarketTables(spark, data_dir)
    labels = tables.labelled_rows(t.train_targets)
    rv = feats.wap1_rv(t.book_train.join(bounded_broadcast(labels.select("stock_id").distinct()), "stock_id", "left_semi"))
    base = labels.join(rv, K, "left").select(
        "stock_id", "target", F.col("rv").alias("prediction"),
        (usable() & F.col("rv").isNotNull()).alias("scored"), (~usable()).alias("skip"))
    y, p, scored = F.col("target"), F.col("prediction"), F.col("scored")
    metrics = [
        F.count(F.when(scored, 1)).cast("long").alias("n"),
        F.sqrt(F.avg(F.when(scored, F.pow((y - p) / y, 2)))).alias("rmspe"),
        F.sqrt(F.avg(F.when(scored, F.pow(y - p, 2)))).alias("rmse"),
        F.count(F.when(F.col("skip"), 1)).cast("long").alias("skipped"),
    ]
    per_stock = base.groupBy("stock_id").agg(*metrics).where(F.col("n") > 0)
    overall = base.agg(*metrics).select(F.lit(None).cast("long").alias("stock_id"), "n", "rmspe",
                                        "rmse", "skipped")
    return per_stock.select("stock_id", "n", "rmspe", "rmse", "skipped").unionByName(overall)


def feature_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tree feature: rows of the training table, rows where it is NULL, and the share."""
    t = MarketTables(spark, data_dir)
    tree = tables.tree_table(training_keyed(t), stock_vocabulary(t.book_train))
    names = tables.TREE_FEATURES
    counts = tree.agg(*[F.count(F.lit(1)).alias(f"{c}#rows") for c in names[:1]],
                      *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}#null") for c in names])
    counts = counts.select(*[F.col(f"`{names[0]}#rows`").alias(f"{c}#rows") for c in names],
                           *[F.col(f"`{c}#null`") for c in names])
    long = _unpivot(counts, names, {"n_rows": "#rows", "n_null": "#null"})
    return long.select(
        "feat", F.col("n_rows").cast("long"), F.col("n_null").cast("long"),
        F.try_divide(F.col("n_null"), F.col("n_rows")).cast("double").alias("null_share"))


def feature_drift_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket feature: training mean and std, test mean, their difference and z-score."""
    t = MarketTables(spark, data_dir)
    names = feats.BUCKET_FEATURES
    train_stocks = t.train_targets.select("stock_id").distinct()
    test_stocks = t.test_requests.select("stock_id").distinct()
    train = feats.bucket_features(t.book_train.join(bounded_broadcast(train_stocks), "stock_id", "left_semi"),
                                  t.trade_train.join(bounded_broadcast(train_stocks), "stock_id", "left_semi"))
    test = feats.bucket_features(t.book("test").join(bounded_broadcast(test_stocks), "stock_id", "left_semi"),
                                 t.trades("test").join(bounded_broadcast(test_stocks), "stock_id", "left_semi"))
    tr = train.agg(*[F.avg(c).alias(f"{c}#mean") for c in names],
                   *[F.stddev_samp(c).alias(f"{c}#std") for c in names])
    te = test.agg(*[F.avg(c).alias(f"{c}#test") for c in names])
    a = _unpivot(tr, names, {"train_mean": "#mean", "train_std": "#std"})
    b = _unpivot(te, names, {"test_mean": "#test"})
    return a.join(b, "feat", "inner").select(
        "feat",
        F.col("train_mean").cast("double"), F.col("train_std").cast("double"),
        F.col("test_mean").cast("double"),
        (F.col("test_mean") - F.col("train_mean")).cast("double").alias("diff"),
        F.when(F.col("train_std") != 0, (F.col("test_mean") - F.col("train_mean")) / F.col("train_std"))
        .cast("double").alias("z"),
    )


def _quality(ticks_raw: DataFrame, source: str, book: bool) -> DataFrame:
    """Defect counts per bucket of one raw tick table.

    The ticks are hash-partitioned once by (bucket, second): the copy count per seq,
    the per-second row count and the per-bucket sums are then computed without
    another shuffle of tick rows; only per-second rows move to the bucket grouping.
    """
    keyed = ticks_raw.repartition(*K, SECONDS)
    if book:
        bad_price = ((F.col("bid_price1").isNull() | F.isnan("bid_price1") | (F.col("bid_price1") <= 0))
                     | (F.col("ask_price1").isNull() | F.isnan("ask_price1") | (F.col("ask_price1") <= 0)))
        bad_size = (F.col("bid_size1") + F.col("ask_size1")) == 0
        null_l2 = (F.col("bid_price2").isNull() | F.col("ask_price2").isNull()
                   | F.col("bid_size2").isNull() | F.col("ask_size2").isNull())
        b1, a1 = finite("bid_price1"), finite("ask_price1")
        crossed = (b1 > 0) & (a1 > 0) & (b1 >= a1)
    else:
        bad_price = F.col("price").isNull() | F.isnan("price") | (F.col("price") <= 0)
        bad_size = ((F.col("size") == 0) | F.col("order_count").isNull() | (F.col("order_count") == 0))
        null_l2 = F.lit(False)
        crossed = F.lit(False)
    sec = F.col(SECONDS)
    flags = {
        "out_of_range_seconds": (sec < 0) | (sec >= BUCKET_SECONDS),
        "bad_price": bad_price,
        "bad_size": bad_size,
        "null_level2": null_l2,
        "crossed": crossed,
    }
    per_seq = keyed.groupBy(*K, SECONDS, SEQ).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(F.coalesce(e, F.lit(False)).cast("int")).alias(n) for n, e in flags.items()],
    )
    per_second = per_seq.groupBy(*K, SECONDS).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(n).alias(n) for n in flags],
    )
    return per_second.groupBy(*K).agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        *[F.sum(n).cast("long").alias(n) for n in flags],
        F.sum(F.when(F.col("distinct_rows") >= 2, F.col("distinct_rows")).otherwise(0))
        .cast("long").alias("shared_second"),
    ).select(F.lit(source).alias("source"), *K, "rows", "repeated_rows", *flags, "shared_second")


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality defect counts for every bucket of the four tick tables, written as a table."""
    t = MarketTables(spark, data_dir)
    parts = [
        _quality(t.raw("book_train"), "book_train", True),
        _quality(t.raw("book_test"), "book_test", True),
        _quality(t.raw("trade_train"), "trade_train", False),
        _quality(t.raw("trade_test"), "trade_test", False),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return write_table(report, job_dir(spark, "tick_quality_report"), partition_by=None)


def _coverage(book: DataFrame, trades: DataFrame, keys: DataFrame, vocabulary: DataFrame,
              split: str) -> DataFrame:
    has_book = book.groupBy(*K).agg(F.lit(True).alias("has_book"))
    distinct_trades = trades.select(*K, SECONDS, SEQ).dropDuplicates([*K, SEQ])
    sec = F.col(SECONDS)
    trade_counts = distinct_trades.groupBy(*K).agg(
        F.count(F.lit(1)).alias("trade_rows"),
        F.count(F.when((sec >= 0) & (sec < 300), 1)).alias("trades_first_half"),
        F.count(F.when((sec >= 300) & (sec < BUCKET_SECONDS), 1)).alias("trades_second_half"),
    )
    has_key = keys.groupBy(*K).agg(F.lit(True).alias("has_key"))
    buckets = (has_book.select(*K).unionByName(trade_counts.select(*K))
               .unionByName(has_key.select(*K)).distinct())
    out = (buckets.join(has_book, K, "left").join(trade_counts, K, "left").join(has_key, K, "left")
           .join(vocabulary.select("stock_id", F.lit(True).alias("known")), "stock_id", "left"))
    return out.select(
        F.lit(split).alias("split"), *K,
        F.coalesce("has_book", F.lit(False)).alias("has_book"),
        F.col("trade_rows").isNotNull().alias("has_trades"),
        F.coalesce("has_key", F.lit(False)).alias("has_key"),
        F.coalesce("known", F.lit(False)).alias("known_stock"),
        F.coalesce("trade_rows", F.lit(0)).cast("long").alias("trade_rows"),
        F.coalesce("trades_first_half", F.lit(0)).cast("long").alias("trades_first_half"),
        F.coalesce("trades_second_half", F.lit(0)).cast("long").alias("trades_second_half"),
    )


def bucket_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and bucket: whether it has book ticks, trades and a target or request."""
    t = MarketTables(spark, data_dir)
    vocabulary = stock_vocabulary(t.book_train)
    train = _coverage(t.book_train, t.trade_train, t.train_targets, vocabulary, "train")
    test = _coverage(t.book("test"), t.trades("test"), t.test_requests, vocabulary, "test")
    return train.unionByName(test)


def stock_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vector of the stock index for every distinct labelled bucket, all
    categories kept; all zeros for a stock outside the vocabulary."""
    t = MarketTables(spark, data_dir)
    vocabulary = stock_vocabulary(t.book_train).persist()
    size = vocabulary.count()
    rows = index_stocks(tables.labelled_rows(t.train_targets).select(*K), vocabulary)
    hot = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                      lambda i: F.when(i == F.col("stock_id_idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return rows.select(*K, (hot if size > 0 else F.array().cast("array<double>")).alias("one_hot"))
