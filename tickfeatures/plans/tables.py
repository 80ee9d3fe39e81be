"""Model tables: labelled training rows and scoring rows with their features.

* ``labelled_rows`` / ``request_rows`` -- the keys (one row per bucket to learn or forecast).
* ``keyed_features`` -- keys left-joined to the 128 bucket features of their stocks.
* ``context_table`` -- adds per-time and per-stock context (176 features).
* ``tree_table`` -- the 104-feature profile of the boosted trees, missing values kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import row_id
from tickfeatures.operators.context import CONTEXT_COLUMNS, context_names, with_context
from tickfeatures.operators.dimensions import bounded_broadcast, index_stocks
from tickfeatures.operators.series import BOOK, TRADE
from tickfeatures.plans.features import BUCKET_FEATURES, bucket_features, change_names

KEY_COLUMNS = ("row_id", "stock_id", "time_id")


def _tree_features() -> list[str]:
    """stock index, whole-bucket and change features, the trailing-window volatilities,
    and the mean and std (not skew) of the eight context columns per time and per stock."""
    names = ["stock_id_idx"]
    names += BOOK.feature_names() + change_names(BOOK)
    names += ["book_last_300_log_return_wap1_rv", "book_last_300_log_return_wap2_rv"]
    names += TRADE.feature_names() + change_names(TRADE)
    names += ["trade_last_300_log_return_rv", "trade_last_300_seconds_diff_rv"]
    names += context_names("time_id", stats=("mean", "std"))
    names += context_names("stock_id", stats=("mean", "std"))
    return names


TREE_FEATURES = _tree_features()
CONTEXT_FEATURES = BUCKET_FEATURES + context_names("time_id") + context_names("stock_id")
DENSE_FEATURES = CONTEXT_FEATURES  # the 176 numeric inputs of the networks


def labelled_rows(targets: DataFrame) -> DataFrame:
    """One row per distinct bucket of the labels: row_id, stock_id, time_id, target.

    Labels repeated for the same bucket are copies and count once.
    """
    return (
        targets.dropDuplicates(list(BUCKET_KEYS))
        .select(row_id().alias("row_id"), "stock_id", "time_id", "target")
    )


def request_rows(requests: DataFrame) -> DataFrame:
    """The scoring requests as given: row_id, stock_id, time_id."""
    return requests.select("row_id", "stock_id", "time_id")


def keyed_features(keys: DataFrame, book: DataFrame, trades: DataFrame) -> DataFrame:
    """Every key row with the bucket features of its bucket (NULL where it has none).

    Ticks are first restricted to the stocks named by the keys (a semi join against
    the distinct stock ids, broadcast after a check of their number), so unused stocks
    are never shuffled and ticks are never shuffled by stock.
    """
    stocks = keys.select("stock_id").distinct()
    b = book.join(bounded_broadcast(stocks), "stock_id", "left_semi")
    t = trades.join(bounded_broadcast(stocks), "stock_id", "left_semi")
    return keys.join(bucket_features(b, t), list(BUCKET_KEYS), "left")


def context_table(keyed: DataFrame) -> DataFrame:
    """Keyed features plus per-time and per-stock context of the eight volatility columns."""
    return with_context(keyed, CONTEXT_COLUMNS)


def ordered_table(df: DataFrame, leading: list[str], features: list[str]) -> DataFrame:
    return df.select(*leading, *features)


def tree_table(keyed: DataFrame, vocabulary: DataFrame, with_target: bool = True) -> DataFrame:
    """Keys, (target,) and the 104 tree features; missing values are kept."""
    ctx = index_stocks(context_table(keyed), vocabulary)
    leading = list(KEY_COLUMNS) + (["target"] if with_target else [])
    return ordered_table(ctx, leading, TREE_FEATURES)


def zero_filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces NULL with 0 in ``columns``."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).cast(df.schema[c].dataType).alias(c)
                       if c in set(columns) else F.col(c) for c in df.columns])


def dense_input(keyed: DataFrame, vocabulary: DataFrame, with_target: bool = True) -> DataFrame:
    """The unscaled network input: features zero-filled, context computed on the filled
    values, and filled again so small groups cannot leave a NULL std or skew.
    Unknown stocks get NULL ``stock_id_idx`` here; models map it to a reserved index."""
    filled = zero_filled(keyed, BUCKET_FEATURES)
    ctx = zero_filled(context_table(filled), CONTEXT_FEATURES)
    leading = list(KEY_COLUMNS) + (["target"] if with_target else [])
    return index_stocks(ctx, vocabulary).select(*leading, "stock_id_idx", *DENSE_FEATURES)


def fit_dense_scalers(train_input: DataFrame, n_quantiles: int = 2000) -> tuple[DataFrame, DataFrame]:
    """Fits the quantile-normal scaler on the unscaled training input, then the
    min-max scaler on its normal-shaped output.  Returns both states."""
    from tickfeatures.operators.scaling import fit_minmax, fit_quantiles, quantile_transform

    quantiles = fit_quantiles(train_input, DENSE_FEATURES, n_quantiles)
    normal = quantile_transform(train_input, quantiles, DENSE_FEATURES, "normal")
    return quantiles, fit_minmax(normal, DENSE_FEATURES)


def scale_dense(df: DataFrame, quantiles: DataFrame, minmax: DataFrame) -> DataFrame:
    """Applies fitted dense scalers: quantile-normal, then min-max to [-1, 1]."""
    from tickfeatures.operators.scaling import minmax_transform, quantile_transform

    normal = quantile_transform(df, quantiles, DENSE_FEATURES, "normal")
    return minmax_transform(normal, minmax, DENSE_FEATURES)


def fit_scale_dense(train_input: DataFrame, n_quantiles: int = 2000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fits both dense scalers and returns ``(scaled, quantiles, minmax)``; the
    normal-shaped table is kept once for both the min-max fit and the output."""
    from tickfeatures.operators.scaling import fit_minmax, fit_quantiles, minmax_transform, quantile_transform

    quantiles = fit_quantiles(train_input, DENSE_FEATURES, n_quantiles)
    normal = quantile_transform(train_input, quantiles, DENSE_FEATURES, "normal").persist()
    minmax = fit_minmax(normal, DENSE_FEATURES)
    return minmax_transform(normal, minmax, DENSE_FEATURES), quantiles, minmax
