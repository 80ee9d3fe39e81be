"""Per-tick series of the order book and the trade tape, and the statistics taken over them.

A ``TickKind`` describes one tick table: which raw columns it carries, the row-local
series derived from them, the *differenced* series (a level whose change from the
previous tick of the bucket is the series, such as a log return), and the
aggregation spec that turns a bucket's ticks into features named
``{prefix}_{series}_{statistic}``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfeatures.functions.columns import finite_div, relative_spread, safe_ln, weighted_price

SECONDS = "seconds_in_bucket"
SEQ = "seq"

# Statistics a series can ask for.  count counts the bucket's rows; sum, abs_sum and
# rv are 0 over no values; mean, std (sample) and max_sub_min are then NULL.
STATISTICS = ("count", "sum", "mean", "std", "max_sub_min", "abs_sum", "rv")


@dataclass(frozen=True)
class TickKind:
    prefix: str
    raw_columns: tuple[str, ...]
    row_series: Callable[[], dict[str, Column]]
    differenced: Callable[[], dict[str, Column]]
    integral: frozenset[str]
    spec: tuple[tuple[str, tuple[str, ...]], ...]
    row_names: tuple[str, ...]
    differenced_names: tuple[str, ...]

    @property
    def series_names(self) -> tuple[str, ...]:
        return self.row_names + self.differenced_names

    def feature_names(self, prefix: str | None = None, spec=None) -> list[str]:
        p = self.prefix if prefix is None else prefix
        return [f"{p}_{s}_{stat}" for s, stats in (spec or self.spec) for stat in stats]


def _book_row_series() -> dict[str, Column]:
    bp1, ap1, bp2, ap2 = (F.col(c) for c in ("bid_price1", "ask_price1", "bid_price2", "ask_price2"))
    bs1, as1, bs2, as2 = (F.col(c) for c in ("bid_size1", "ask_size1", "bid_size2", "ask_size2"))
    wap1 = weighted_price(bp1, bs1, ap1, as1)
    wap2 = weighted_price(bp2, bs2, ap2, as2)
    return {
        "wap1": wap1,
        "wap2": wap2,
        "wap_balance": wap1 - wap2,
        "price_spread1": relative_spread(bp1, ap1),
        "price_spread2": relative_spread(bp2, ap2),
        "bid_spread": bp1 - bp2,
        "ask_spread": ap2 - ap1,
        # Named like a spread but defined as the sum of the two level gaps.
        "bid_ask_spread": (bp1 - bp2) - (ap1 - ap2),
        "total_volume": (as1 + as2) + (bs1 + bs2),
        "volume_imbalance": (as1 + as2) - (bs1 + bs2),
    }


def _book_differenced() -> dict[str, Column]:
    rows = _book_row_series()
    return {
        "log_return_wap1": safe_ln(rows["wap1"]),
        "log_return_wap2": safe_ln(rows["wap2"]),
    }


def _trade_row_series(price_per_order_numerator: str = "price") -> Callable[[], dict[str, Column]]:
    def build() -> dict[str, Column]:
        price, size, orders = F.col("price"), F.col("size"), F.col("order_count")
        return {
            "price": price,
            "size": size,
            "order_count": orders,
            "amount": price * size,
            # Price per order under the historical name; the numerator is configurable.
            "size_div_order_count": finite_div(F.col(price_per_order_numerator), orders),
        }

    return build


def _trade_differenced() -> dict[str, Column]:
    return {
        "log_return": safe_ln(F.col("price")),
        "seconds_diff": F.col(SECONDS).cast("double"),
    }


# Order-book statistics per series, in feature order.
BOOK_SPEC = (
    ("time_id", ("count",)),
    ("wap1", ("mean", "std", "max_sub_min")),
    ("wap2", ("mean", "std", "max_sub_min")),
    ("log_return_wap1", ("mean", "std", "abs_sum", "rv")),
    ("log_return_wap2", ("mean", "std", "abs_sum", "rv")),
    ("wap_balance", ("mean", "std", "abs_sum")),
    ("price_spread1", ("sum", "mean", "std")),
    ("price_spread2", ("sum", "mean", "std")),
    ("bid_spread", ("sum", "mean", "std")),
    ("ask_spread", ("sum", "mean", "std")),
    ("bid_ask_spread", ("mean", "std", "abs_sum")),
    ("total_volume", ("sum", "mean", "std")),
    ("volume_imbalance", ("mean", "std", "abs_sum")),
)

# Trade statistics per series, in feature order.
TRADE_SPEC = (
    ("time_id", ("count",)),
    ("price", ("mean", "std", "max_sub_min")),
    ("log_return", ("mean", "std", "abs_sum", "rv")),
    ("size", ("sum", "max_sub_min")),
    ("order_count", ("sum", "max_sub_min")),
    ("amount", ("sum", "mean", "std", "max_sub_min")),
    ("size_div_order_count", ("mean", "std")),
    ("seconds_diff", ("mean", "std", "abs_sum", "rv")),
)

BOOK = TickKind(
    prefix="book",
    raw_columns=("bid_price1", "ask_price1", "bid_price2", "ask_price2",
                 "bid_size1", "ask_size1", "bid_size2", "ask_size2"),
    row_series=_book_row_series,
    differenced=_book_differenced,
    integral=frozenset({"total_volume", "volume_imbalance"}),
    spec=BOOK_SPEC,
    row_names=("wap1", "wap2", "wap_balance", "price_spread1", "price_spread2", "bid_spread",
               "ask_spread", "bid_ask_spread", "total_volume", "volume_imbalance"),
    differenced_names=("log_return_wap1", "log_return_wap2"),
)

TRADE = TickKind(
    prefix="trade",
    raw_columns=("price", "size", "order_count"),
    row_series=_trade_row_series(),
    differenced=_trade_differenced,
    integral=frozenset({"size", "order_count"}),
    spec=TRADE_SPEC,
    row_names=("price", "size", "order_count", "amount", "size_div_order_count"),
    differenced_names=("log_return", "seconds_diff"),
)


def trade_kind(price_per_order_numerator: str = "price") -> TickKind:
    """The trade kind; ``"size"`` gives the per-order size its name suggests."""
    if price_per_order_numerator == "price":
        return TRADE
    return TickKind(
        prefix="trade",
        raw_columns=TRADE.raw_columns,
        row_series=_trade_row_series(price_per_order_numerator),
        differenced=_trade_differenced,
        integral=TRADE.integral,
        spec=TRADE_SPEC,
        row_names=TRADE.row_names,
        differenced_names=TRADE.differenced_names,
    )
