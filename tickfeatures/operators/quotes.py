"""Order-book quotes: matching trades with the quote in force, and finding defective snapshots.

A trade's quote is the latest usable one of its bucket.  Both streams are merged in time
order within 10-second chunks, where a running last value finds the quote; a chunk that
begins before its first quote takes over the last quote of the chunks before it.  As in
``ordered``, no task holds more than one chunk of ticks or one row per chunk of a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfeatures import BUCKET_KEYS
from tickfeatures.functions.columns import BUCKET_SECONDS, finite
from tickfeatures.operators.ordered import CHUNK, chunk_of
from tickfeatures.operators.series import SECONDS, SEQ

# Prices this close to the middle of the quote count as equal to it.
PRICE_TOLERANCE = 1e-9


def usable_mid() -> Column:
    """The middle of a snapshot's best bid and ask; NULL unless 0 < bid < ask, both finite."""
    bid, ask = finite("bid_price1"), finite("ask_price1")
    return F.when((bid > 0) & (bid < ask), (bid + ask) / 2)


def match_quotes(trades: DataFrame, book: DataFrame, values: list[str], keys=BUCKET_KEYS) -> DataFrame:
    """Every distinct trade (by ``seq``) with its ``values`` columns and ``mid``, the middle of
    the last usable quote at or before its second; NULL if its bucket has none by then."""
    keys = list(keys)
    quotes = book.select(*keys, SECONDS, SEQ, F.lit(False).alias("_is_trade"), usable_mid().alias("_mid"),
                         *[F.lit(None).cast(trades.schema[v].dataType).alias(v) for v in values])
    both = quotes.where("_mid is not null").unionByName(
        trades.select(*keys, SECONDS, SEQ, F.lit(True).alias("_is_trade"), F.lit(None).cast("double").alias("_mid"), *values))
    # At equal seconds the quotes come first, and copies of a row are neighbours.
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(SECONDS, "_is_trade", SEQ)
    both = both.withColumn(CHUNK, chunk_of()).select(
        "*", F.last("_mid", ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias("_quote"),
        F.lag(F.struct("_is_trade", SEQ)).over(in_chunk).alias("_before"))
    last = both.groupBy(*keys, CHUNK).agg(F.max_by("_quote", F.struct(SECONDS, "_is_trade", SEQ)).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, CHUNK, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    is_new = F.col("_before").isNull() | (F.col("_before") != F.struct("_is_trade", SEQ))
    return both.where(F.col("_is_trade") & is_new).join(carried, [*keys, CHUNK]).select(
        *keys, SECONDS, SEQ, *values, F.coalesce("_quote", "_carried").alias("mid"))


def order_flow(matched: DataFrame, keys=BUCKET_KEYS) -> DataFrame:
    """Per bucket: trades, matched trades, mean effective spread, sizes bought and sold, and
    their balance.  A trade above the middle of its quote was bought, one below it sold."""
    price = finite("price")
    is_matched = F.col("mid").isNotNull() & (price > 0)
    away = price - F.col("mid")
    away = F.when(is_matched, F.when(F.abs(away) > PRICE_TOLERANCE, away).otherwise(0.0))
    rows = matched.select(*keys, "size", away.alias("away"), (2 * F.abs(away) / F.col("mid")).alias("spread"))
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_trades"), F.count("away").alias("n_matched"), F.avg("spread").alias("effective_spread"),
        F.coalesce(F.sum(F.when(F.col("away") > 0, F.col("size"))), F.lit(0)).alias("buy_size"),
        F.coalesce(F.sum(F.when(F.col("away") < 0, F.col("size"))), F.lit(0)).alias("sell_size"))
    return sums.withColumn("imbalance", F.try_divide(
        (F.col("buy_size") - F.col("sell_size")).cast("double"), (F.col("buy_size") + F.col("sell_size")).cast("double")))


def snapshot_defects(bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """The reasons why a snapshot cannot be used, as a list; empty for a usable one."""
    bid, ask = finite("bid_price1"), finite("ask_price1")
    is_in_bucket = (F.col(SECONDS) >= 0) & (F.col(SECONDS) < bucket_seconds)
    found = {
        "second outside the bucket": ~F.coalesce(is_in_bucket, F.lit(False)),
        "no valid bid price": ~F.coalesce(bid > 0, F.lit(False)),
        "no valid ask price": ~F.coalesce(ask > 0, F.lit(False)),
        "nothing offered at the best prices": F.col("bid_size1") + F.col("ask_size1") == 0,
        "bid not below ask": bid >= ask,
    }
    return F.array_compact(F.array(*[F.when(is_so, F.lit(reason)) for reason, is_so in found.items()]))


def usable_snapshots(book: DataFrame) -> DataFrame:
    """The snapshots without a defect, copies included."""
    return book.where(F.size(snapshot_defects()) == 0)
