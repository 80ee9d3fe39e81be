"""Hand-computed examples for the tick series, bucket statistics and their edge cases."""

import math

import pytest
from pyspark.sql import Row

from tickfeatures.operators.ordered import tick_series
from tickfeatures.operators.series import BOOK
from tickfeatures.plans import features as feats
from tickfeatures.sources.schemas import BOOK_SCHEMA, TRADE_SCHEMA

# Level-1 quotes; level 2 sits 0.01 further out with the same sizes.
BOOK_ROWS = [
    (0, 5, 0, 0.99, 1.01, 100, 100),
    (0, 5, 100, 1.00, 1.02, 300, 100),
    (0, 5, 300, 1.00, 1.02, 100, 300),
    (0, 5, 599, 1.01, 1.03, 100, 100),
    (0, 11, 300, 0.99, 1.01, 100, 100),
    (0, 11, 400, 1.00, 1.02, 100, 100),
    (0, 16, 10, 0.99, 1.01, 100, 100),
    (1, 5, 450, 0.99, 1.01, 100, 100),
    (1, 5, 500, 1.01, 1.03, 100, 100),
]

TRADE_ROWS = [
    (0, 5, 10, 1.000, 100, 2),
    (0, 5, 310, 1.010, 50, 1),
    (0, 5, 350, 1.005, 10, 5),
    (0, 11, 20, 1.000, 7, 1),
]


def book_frame(spark, rows=BOOK_ROWS):
    data = [(s, t, sec, b, a, b - 0.01, a + 0.01, bs, asz, bs, asz, i)
            for i, (s, t, sec, b, a, bs, asz) in enumerate(rows)]
    return spark.createDataFrame(data, BOOK_SCHEMA)


def trade_frame(spark, rows=TRADE_ROWS):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], TRADE_SCHEMA)


def by_bucket(df):
    return {(r["stock_id"], r["time_id"]): r for r in df.collect()}


def test_book_features_worked_example(spark):
    got = by_bucket(feats.book_features(book_frame(spark)))
    expected = {
        (0, 5): (4, 1.010, 0.00912871, 0.02322044, 0.01781903, 0.00293042, 0.196810),
        (0, 11): (2, 1.005, 0.00707107, 0.00995033, 0.00995033, -0.00786870, -0.441565),
        (0, 16): (1, 1.000, None, 0.0, None, None, None),
        (1, 5): (2, 1.010, 0.01414214, 0.01980263, 0.01980263, None, None),
    }
    assert set(got) == set(expected)
    for key, (count, mean, std, rv, tail_rv, diff, pct) in expected.items():
        r = got[key]
        assert r["book_time_id_count"] == count
        assert r["book_wap1_mean"] == pytest.approx(mean, abs=1e-8)
        for name, want in (("book_wap1_std", std), ("book_log_return_wap1_rv", rv),
                           ("book_last_300_log_return_wap1_rv", tail_rv),
                           ("book_log_return_wap1_rv_diff", diff),
                           ("book_log_return_wap1_rv_pct_change", pct)):
            if want is None:
                assert r[name] is None, (key, name, r[name])
            else:
                assert r[name] == pytest.approx(want, abs=1e-6), (key, name)
    # An empty trailing window leaves every tail column NULL, the count included.
    assert got[(0, 16)]["book_last_300_time_id_count"] is None


def test_change_stays_in_bucket_when_asked(spark):
    got = by_bucket(feats.book_features(book_frame(spark), within_bucket=True))
    assert got[(0, 11)]["book_log_return_wap1_rv_diff"] is None


def test_trade_features_worked_example(spark):
    got = by_bucket(feats.trade_features(trade_frame(spark)))
    a, b = got[(0, 5)], got[(0, 11)]
    assert a["trade_time_id_count"] == 3
    assert a["trade_price_std"] == pytest.approx(0.005, abs=1e-9)
    assert a["trade_log_return_rv"] == pytest.approx(0.01111928, abs=1e-8)
    assert a["trade_amount_sum"] == pytest.approx(160.55, abs=1e-9)
    assert a["trade_size_div_order_count_mean"] == pytest.approx(0.57033333, abs=1e-8)
    assert a["trade_seconds_diff_rv"] == pytest.approx(302.65491901, abs=1e-6)
    assert a["trade_last_300_log_return_rv"] == pytest.approx(0.01111928, abs=1e-8)
    # One trade: std filled with 0, returns and gaps 0, empty tail all NULL.
    assert (b["trade_time_id_count"], b["trade_price_std"], b["trade_log_return_rv"]) == (1, 0.0, 0.0)
    assert b["trade_amount_sum"] == pytest.approx(7.0)
    assert b["trade_size_div_order_count_mean"] == pytest.approx(1.0)
    assert b["trade_seconds_diff_rv"] == 0.0
    assert b["trade_last_300_log_return_rv"] is None and b["trade_last_300_time_id_count"] is None


def test_buckets_without_trades_get_null_trade_features(spark):
    got = by_bucket(feats.bucket_features(book_frame(spark), trade_frame(spark)))
    assert got[(0, 16)]["trade_time_id_count"] is None
    assert got[(1, 5)]["trade_log_return_rv"] is None
    assert len(got) == 4


def test_results_ignore_row_order_partitioning_and_repeats(spark):
    base = feats.book_features(book_frame(spark)).toPandas().sort_values(["stock_id", "time_id"])
    rows = BOOK_ROWS[::-1]
    shuffled = book_frame(spark, rows)
    # Same seq numbers as the base frame, in reverse file order, plus exact copies.
    data = [(s, t, sec, b, a, b - 0.01, a + 0.01, bs, asz, bs, asz, len(BOOK_ROWS) - 1 - i)
            for i, (s, t, sec, b, a, bs, asz) in enumerate(rows)]
    repeated = spark.createDataFrame(data + data[:3], BOOK_SCHEMA).repartition(5)
    again = feats.book_features(repeated).toPandas().sort_values(["stock_id", "time_id"])
    assert shuffled.count() == len(BOOK_ROWS)
    for c in base.columns:
        for x, y in zip(base[c], again[c]):
            assert (x != x and y != y) or x == pytest.approx(y, rel=1e-12, abs=1e-15), c


def test_scaling_prices_leaves_returns_unchanged(spark):
    scaled = [(s, t, sec, b * 7.5, a * 7.5, bs, asz) for s, t, sec, b, a, bs, asz in BOOK_ROWS]
    x = by_bucket(feats.wap1_rv(book_frame(spark)))
    y = by_bucket(feats.wap1_rv(book_frame(spark, scaled)))
    for k in x:
        assert y[k]["rv"] == pytest.approx(x[k]["rv"], rel=1e-9, abs=1e-12)


def test_half_buckets_add_up_to_the_whole(spark):
    got = by_bucket(feats.book_features(book_frame(spark)))
    r = got[(0, 5)]
    halves = r["book_log_return_wap1_rv"] ** 2
    first = (math.log(1.015) - math.log(1.0)) ** 2
    second = (math.log(1.005) - math.log(1.015)) ** 2 + (math.log(1.02) - math.log(1.005)) ** 2
    assert halves == pytest.approx(first + second, rel=1e-9)


def test_repeated_seconds_are_ordered_by_seq(spark):
    rows = [Row(stock_id=3, time_id=1, seconds_in_bucket=5, bid_price1=1.0, ask_price1=1.02, bid_price2=0.99,
                ask_price2=1.03, bid_size1=1, ask_size1=1, bid_size2=1, ask_size2=1, seq=2),
            Row(stock_id=3, time_id=1, seconds_in_bucket=5, bid_price1=0.98, ask_price1=1.0, bid_price2=0.97,
                ask_price2=1.01, bid_size1=1, ask_size1=1, bid_size2=1, ask_size2=1, seq=1),
            Row(stock_id=3, time_id=1, seconds_in_bucket=7, bid_price1=1.02, ask_price1=1.04, bid_price2=1.01,
                ask_price2=1.05, bid_size1=1, ask_size1=1, bid_size2=1, ask_size2=1, seq=3)]
    ticks = tick_series(spark.createDataFrame(rows, BOOK_SCHEMA), BOOK).orderBy("seq").collect()
    assert ticks[0]["log_return_wap1"] is None
    assert ticks[1]["log_return_wap1"] == pytest.approx(math.log(1.01) - math.log(0.99))
    assert ticks[2]["log_return_wap1"] == pytest.approx(math.log(1.03) - math.log(1.01))


def test_bad_quotes_give_null_not_errors(spark):
    # Made-up defective quotes: NaN ask, zero bid, both sizes zero, NULL level 2.
    rows = [(9, 1, 0, 1.0, float("nan"), 0.99, 1.01, 1, 1, 1, 1, 1),
            (9, 1, 1, 0.0, 1.0, None, None, 5, 5, None, None, 2),
            (9, 1, 2, 1.0, 1.02, 0.99, 1.03, 0, 0, 1, 1, 3),
            (9, 1, 650, 1.0, 1.02, 0.99, 1.03, 1, 1, 1, 1, 4)]
    from tickfeatures.functions.columns import finite

    df = spark.createDataFrame(rows, BOOK_SCHEMA).withColumn("ask_price1", finite("ask_price1"))
    r = feats.book_features(df).collect()[0]
    assert r["book_time_id_count"] == 4
    assert r["book_last_300_time_id_count"] == 1
    assert r["book_log_return_wap1_rv"] >= 0
