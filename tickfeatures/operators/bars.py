"""Regular bars of irregular ticks, and labelled windows of a feed that never stops.

Both begin with one row per key and short range of seconds, so a liquid stock's ticks are
spread over as many groups as it has ranges.  Everything after that handles these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import BUCKET_SECONDS, finite, weighted_price
from tickfeatures.operators.ordered import CHUNK_SECONDS
from tickfeatures.operators.series import SECONDS, SEQ

PRICES = ("open", "high", "low", "close")


def quote_bars(quotes: DataFrame, keys=BUCKET_KEYS, width: int = CHUNK_SECONDS) -> DataFrame:
    """Per key and ``bar`` of ``width`` seconds with quotes: the first, highest, lowest and last
    level-1 weighted price, ``n_quotes``, and ``squared_returns``, the sum inside the bar.

    ``quotes`` are usable snapshots; those equal in ``seq`` are copies and count once.
    """
    bar = F.floor(F.col(SECONDS) / width).alias("bar")
    price = weighted_price("bid_price1", "bid_size1", "ask_price1", "ask_size1").alias("price")
    # Copies are neighbours in this order: their return is 0, and only the count must skip them.
    in_order = Window.partitionBy(*keys, "bar").orderBy(SECONDS, SEQ)
    ticks = quotes.select(*keys, bar, SECONDS, SEQ, price).select(
        "*", (F.ln("price") - F.ln(F.lag("price").over(in_order))).alias("move"),
        F.lag(SEQ).over(in_order).eqNullSafe(F.col(SEQ)).alias("is_copy"))
    at = F.struct(SECONDS, SEQ)
    return ticks.groupBy(*keys, "bar").agg(
        F.min_by("price", at).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", at).alias("close"), F.count_if(~F.col("is_copy")).alias("n_quotes"),
        F.coalesce(F.sum(F.col("move") * F.col("move")), F.lit(0.0)).alias("squared_returns"))


def trade_bars(trades: DataFrame, keys=BUCKET_KEYS, width: int = CHUNK_SECONDS) -> DataFrame:
    """``volume`` and ``vwap``, the mean price per share, of every bar with valid trades."""
    is_valid = (finite("price") > 0) & (F.col("size") > 0) & (F.col(SECONDS) >= 0) & (F.col(SECONDS) < BUCKET_SECONDS)
    return trades.where(is_valid).dropDuplicates([*keys, SEQ]).groupBy(
        *keys, F.floor(F.col(SECONDS) / width).alias("bar")).agg(
        F.sum("size").alias("volume"), (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"))


def tick_bars(quotes: DataFrame, trades: DataFrame, keys=BUCKET_KEYS, width: int = CHUNK_SECONDS) -> DataFrame:
    """All bars of every bucket with a usable quote, without gaps.

    A bar without quotes takes all prices from the last close before it; bars before the
    bucket's first quote have none.
    """
    keys = list(keys)
    # Every bar with quotes also supplies the empty ones up to the next; the first, those before it.
    in_order = Window.partitionBy(*keys).orderBy("bar")
    since = F.when(F.lag("bar").over(in_order).isNull(), F.lit(0).cast("long")).otherwise(F.col("bar"))
    until = F.coalesce(F.lead("bar").over(in_order), F.lit(BUCKET_SECONDS // width).cast("long")) - 1
    every = quote_bars(quotes, keys, width).select("*", since.alias("since"), until.alias("until")).select(
        "*", F.explode(F.sequence("since", "until")).alias("at"))
    is_own = F.col("at") == F.col("bar")
    filled = every.select(*keys, F.col("at").alias("bar"), *[
        F.when(is_own, F.col(p)).when(F.col("at") > F.col("bar"), F.col("close")).alias(p) for p in PRICES],
        F.when(is_own, F.col("n_quotes")).otherwise(0).alias("n_quotes"))
    return filled.join(trade_bars(trades, keys, width), [*keys, "bar"], "left").select(
        *keys, F.col("bar").cast("int").alias("bar"), *PRICES, "n_quotes",
        F.coalesce("volume", F.lit(0).cast("long")).alias("volume"), "vwap")


def _parts(order: str) -> Column:
    """The summaries of a group's few parts, in order."""
    return F.array_sort(F.collect_list(F.struct(order, "open", "close", "n_quotes", "squared_returns"))).alias("parts")


def _summary() -> list[Column]:
    """One summary of all ``parts``, with the returns from each part to the next."""
    parts = F.col("parts")
    between = F.zip_with(F.slice(parts, F.lit(2), F.size(parts)), F.slice(parts, F.lit(1), F.size(parts) - 1),
                         lambda later, earlier: F.pow(F.ln(later["open"]) - F.ln(earlier["close"]), 2))

    def total(values: Column, zero: Column) -> Column:
        return F.aggregate(values, zero, lambda a, b: a + b)

    return [F.get(parts, F.lit(0))["open"].alias("open"), F.element_at(parts, -1)["close"].alias("close"),
            total(parts["n_quotes"], F.lit(0).cast("long")).alias("n_quotes"),
            total(F.concat(parts["squared_returns"], between), F.lit(0.0)).alias("squared_returns")]


def labelled_windows(feed: DataFrame, window: int = BUCKET_SECONDS, step: int = BUCKET_SECONDS // 2,
                     keys=("stock_id",)) -> DataFrame:
    """Windows of ``window`` seconds of a continuous quote feed, one every ``step`` seconds, with
    their volatility ``rv`` and, as ``target``, that of the window which follows.

    ``feed`` holds usable snapshots whose ``seconds_in_bucket`` counts on without end from 0.
    Windows without quotes, or followed by one without, are left out.  ``window`` must be a
    multiple of ``step``, and ``step`` one of the bars' width.
    """
    if window % step or step % CHUNK_SECONDS:
        raise ValueError(f"{window} must be a multiple of {step}, and that one of {CHUNK_SECONDS}")
    keys, parts = list(keys), window // step

    slot = F.floor(F.col("bar") / (step // CHUNK_SECONDS)).alias("slot")
    slots = quote_bars(feed, keys).groupBy(*keys, slot).agg(_parts("bar")).select(*keys, "slot", *_summary())
    # A slot belongs to the windows that begin with it or up to ``parts - 1`` slots earlier.
    first = F.explode(F.sequence(F.greatest(F.col("slot") - (parts - 1), F.lit(0).cast("long")), F.col("slot"))).alias("first")
    windows = slots.select("*", first).groupBy(*keys, "first").agg(_parts("slot")).select(*keys, "first", *_summary())
    rv = F.sqrt("squared_returns")
    roles = F.explode(F.array(
        F.struct(F.col("first").alias("first"), F.col("n_quotes").alias("n_ticks"), rv.alias("rv"), F.lit(None).cast("double").alias("target")),
        F.struct((F.col("first") - parts).alias("first"), F.lit(None).cast("long").alias("n_ticks"), F.lit(None).cast("double").alias("rv"), rv.alias("target"))))
    return windows.select(*keys, roles.alias("role")).select(*keys, "role.*").groupBy(*keys, "first").agg(
        *[F.max(c).alias(c) for c in ("n_ticks", "rv", "target")]).where("rv is not null and target is not null").select(
        *keys, (F.col("first") * step).alias("window_start"), "n_ticks", "rv", "target")
