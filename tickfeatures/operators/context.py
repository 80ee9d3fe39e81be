"""Cross-sectional context: statistics of volatility features per time id and per stock,
and per-cluster means spread into one column per cluster.

Both context groupings are ordinary ``groupBy`` aggregations with partial
(map-side) aggregation, so a stock or time id holding a large share of the rows only
adds partial-aggregate rows to the shuffle, never a large group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfeatures.functions.stats import adjusted_skew
from tickfeatures.operators.dimensions import has_few_rows

# The eight volatility columns summarised across stocks and across time.
CONTEXT_COLUMNS = (
    "book_log_return_wap1_rv",
    "book_log_return_wap2_rv",
    "trade_log_return_rv",
    "trade_seconds_diff_rv",
    "book_last_300_log_return_wap1_rv",
    "book_last_300_log_return_wap2_rv",
    "trade_last_300_log_return_rv",
    "trade_last_300_seconds_diff_rv",
)
CONTEXT_STATS = ("mean", "std", "skew")

# Liquidity and volatility columns averaged within each stock cluster.
CLUSTER_COLUMNS = (
    "book_log_return_wap1_rv",
    "book_total_volume_mean",
    "trade_size_sum",
    "trade_order_count_sum",
    "book_price_spread1_mean",
    "book_bid_spread_mean",
    "book_ask_spread_mean",
    "book_volume_imbalance_mean",
    "book_bid_ask_spread_mean",
)


def _stat(stat: str, c: str) -> Column:
    if stat == "mean":
        return F.avg(c)
    if stat == "std":
        return F.stddev_samp(c)
    if stat == "skew":
        return adjusted_skew(c)
    raise ValueError(stat)


def context_names(key: str, columns=CONTEXT_COLUMNS, stats=CONTEXT_STATS) -> list[str]:
    return [f"{key}_{c}_{s}" for c in columns for s in stats]


def context_stats(rows: DataFrame, key: str, columns=CONTEXT_COLUMNS, stats=CONTEXT_STATS) -> DataFrame:
    """One row per value of ``key`` with ``{key}_{column}_{mean,std,skew}``.

    Each statistic is over the group's non-NULL values: mean NULL with no value,
    std (sample) NULL below two, skew (bias-adjusted) NULL below three and 0 for
    constant input.
    """
    return rows.groupBy(key).agg(
        *[_stat(s, c).cast("double").alias(f"{key}_{c}_{s}") for c in columns for s in stats]
    )


def with_context(rows: DataFrame, columns=CONTEXT_COLUMNS, stats=CONTEXT_STATS) -> DataFrame:
    """Adds the per-time, then the per-stock, context statistics to every row.

    The statistics are computed from ``rows`` themselves, so a row's context depends
    on the other rows of the same table (the whole training set, or the scoring batch).
    The statistics per stock are broadcast if there are few enough stocks, so that the
    rows are not shuffled by stock.
    """
    by_time = context_stats(rows, "time_id", columns, stats)
    by_stock = context_stats(rows, "stock_id", columns, stats)
    if has_few_rows(rows.select("stock_id").distinct()):
        by_stock = F.broadcast(by_stock)
    return rows.join(by_time, "time_id", "left").join(by_stock, "stock_id", "left")


def cluster_means(rows: DataFrame, clusters: DataFrame, cluster_values: list[int],
                  columns=CLUSTER_COLUMNS) -> DataFrame:
    """One row per time id with ``{column}_c{cluster}``: the mean of the column over
    the rows of that cluster.  Stocks without a cluster are left out.

    ``cluster_values`` fixes the pivot columns, so the pivot needs no extra pass to
    discover them.
    """
    mapped = rows.join(clusters, "stock_id", "inner")
    pivoted = mapped.groupBy("time_id").pivot("cluster", cluster_values).agg(
        *[F.avg(c).alias(c) for c in columns]
    )
    renamed = []
    for c in columns:
        for k in cluster_values:
            src = f"{k}_{c}" if len(columns) > 1 else f"{k}"
            renamed.append(F.col(f"`{src}`").alias(f"{c}_c{k}"))
    return pivoted.select("time_id", *renamed)


def with_clusters(rows: DataFrame, clusters: DataFrame, cluster_values: list[int],
                  columns=CLUSTER_COLUMNS) -> DataFrame:
    """Adds each row's ``cluster`` and every cluster's per-time means."""
    means = cluster_means(rows, clusters, cluster_values, columns)
    return rows.join(clusters, "stock_id", "left").join(means, "time_id", "left")
