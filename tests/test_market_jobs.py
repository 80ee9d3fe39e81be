"""Order flow, usable quotes and stock groups on small made-up markets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickfeatures.operators.bars import labelled_windows, tick_bars
from tickfeatures.operators.context import cluster_means
from tickfeatures.operators.linear import fit_relative
from tickfeatures.operators.quotes import match_quotes, order_flow
from tickfeatures.operators.stock_groups import cluster_profiles, correlation_profiles
from tickfeatures.plans.market_jobs import clean_book_ticks, fit_stock_clusters, linear_rv_forecast
from tickfeatures.plans.feature_jobs import bucket_wap1_rv

BOOK = "stock_id long, time_id int, seconds_in_bucket int, seq long, bid_price1 double, ask_price1 double"
TRADES = "stock_id long, time_id int, seconds_in_bucket int, seq long, price double, size long"


def test_a_quote_stays_in_force_over_later_chunks(spark):
    # Made up for the test: quotes with equal seconds, a crossed one, and none for 20 seconds.
    book = [(1, 5, 3, 10, 0.9, 1.1), (1, 5, 3, 12, 0.8, 1.0), (1, 5, 3, 11, 0.7, 0.9), (1, 5, 14, 13, 1.2, 1.1),
            (1, 5, 40, 14, 1.9, 2.1), (2, 5, 9, 15, 1.0, 1.2)]
    trades = [(1, 5, 2, 1, 1.0, 5), (1, 5, 3, 2, 1.0, 7), (1, 5, 27, 3, 0.8, 4), (1, 5, 27, 3, 0.8, 4), (1, 5, 27, 4, 0.9, 9),
              (1, 5, 40, 5, float("nan"), 1), (1, 5, -1, 6, 1.0, 2), (2, 5, 700, 7, 1.3, 3), (3, 5, 0, 8, 1.0, 1)]
    matched = match_quotes(spark.createDataFrame(trades, TRADES), spark.createDataFrame(book, BOOK), ["price", "size"])
    mids = {r.seq: r.mid and round(r.mid, 9) for r in matched.collect()}
    assert mids == {1: None, 2: 0.9, 3: 0.9, 4: 0.9, 5: 2.0, 6: None, 7: 1.1, 8: None} and matched.count() == 8
    flow = {r.stock_id: r for r in order_flow(matched).collect()}
    assert (flow[1].n_trades, flow[1].n_matched, flow[1].buy_size, flow[1].sell_size) == (6, 3, 7, 4)
    assert flow[1].effective_spread == pytest.approx((2 * 0.1 / 0.9 * 2 + 0) / 3) and flow[1].imbalance == pytest.approx(3 / 11)
    assert (flow[3].n_trades, flow[3].n_matched, flow[3].effective_spread, flow[3].imbalance) == (1, 0, None, None)


def test_volatility_without_defective_snapshots(spark, sf001):
    found = clean_book_ticks(spark, sf001).toPandas()
    whole = bucket_wap1_rv(spark, sf001).toPandas().merge(found, on=["stock_id", "time_id"])
    assert len(whole) == len(found) and np.allclose(whole.rv, whole.rv_all) and (whole.n_ticks_x == whole.n_ticks_y).all()
    clean = found[found.n_rejected == 0]
    assert np.allclose(clean.rv_all, clean.rv_clean) and 0 < len(clean) < len(found)
    assert (found.rv_clean.isna() == (found.n_rejected == found.n_ticks)).all()
    assert found.rv_clean.median() <= found.rv_all.median()


def test_stock_groups_are_nearest_their_own_mean(spark, sf001):
    clusters = fit_stock_clusters(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/train_targets.parquet").where("target > 0 and not isnan(target)").distinct()
    wide = labels.toPandas().pivot(index="time_id", columns="stock_id", values="target")
    shared = wide.notna().astype(int)
    want = wide.corr(min_periods=3).where(shared.T @ shared >= 3).fillna(0).to_numpy()
    np.fill_diagonal(want, 1)
    profiles = correlation_profiles(labels).toPandas().sort_values("stock_id")
    x = np.stack(profiles.profile.to_numpy())
    assert np.allclose(x, want, atol=1e-9)
    group = clusters.toPandas().set_index("stock_id").cluster.reindex(profiles.stock_id).to_numpy()
    assert sorted(set(group)) == list(range(7))
    means = np.stack([x[group == k].mean(axis=0) for k in range(7)])
    distances = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    assert (distances[np.arange(len(x)), group] <= distances.min(axis=1) + 1e-6).all()
    # The features of stock groups read the table as it is.
    rows = labels.select("stock_id", "time_id", F.col("target").alias("x"))
    assert cluster_means(rows, clusters, list(range(7)), ("x", "stock_id")).count() == rows.select("time_id").distinct().count()


def test_fewer_different_stocks_than_groups(spark):
    profiles = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(9)], "stock_id long, profile array<double>")
    found = cluster_profiles(profiles).toPandas()
    assert found.groupby(found.stock_id % 3).cluster.nunique().eq(1).all() and found.cluster.nunique() == 3
    assert cluster_profiles(profiles.limit(0)).isEmpty()


QUOTES = f"{BOOK}, bid_size1 long, ask_size1 long"


def _quote(second, seq, price, time_id=0):
    """A made-up quote of stock 1 whose weighted price is ``price``."""
    return 1, time_id, second, seq, price - 0.1, price + 0.1, 5, 5


def test_bars_without_quotes_take_the_last_close(spark):
    quotes = [_quote(25, 1, 2.0), _quote(25, 2, 3.0), _quote(25, 2, 3.0), _quote(29, 3, 2.5), _quote(590, 4, 4.0)]
    trades = [(1, 0, 3, 1, 2.0, 1), (1, 0, 4, 2, 4.0, 3), (1, 0, 4, 2, 4.0, 3), (1, 0, 600, 3, 9.0, 9), (2, 0, 5, 4, 1.0, 1)]
    bars = tick_bars(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(trades, TRADES)).orderBy("bar").collect()
    assert [(r.stock_id, r.bar) for r in bars] == [(1, i) for i in range(60)]
    got = {r.bar: [x and round(x, 9) for x in r[3:]] for r in bars}
    assert got[0] == [None] * 4 + [0, 4, 3.5] and got[1] == [None] * 4 + [0, 0, None]
    assert got[2] == [2.0, 3.0, 2.0, 2.5, 3, 0, None] and got[3] == got[58] == [2.5] * 4 + [0, 0, None]
    assert got[59] == [4.0] * 4 + [1, 0, None]


def test_windows_are_labelled_with_the_one_that_follows(spark):
    rng = np.random.default_rng(1)
    # Made up for the test: a feed with a silence of half an hour.
    seconds = np.sort(np.r_[rng.integers(0, 2_400, 60), rng.integers(4_200, 6_000, 40)])
    prices = rng.uniform(1, 2, len(seconds))
    feed = spark.createDataFrame([_quote(int(s), i, float(p)) for i, (s, p) in enumerate(zip(seconds, prices))], QUOTES)

    def rv(start):
        inside = (seconds >= start) & (seconds < start + 600)
        return np.sqrt((np.diff(np.log(prices[inside])) ** 2).sum()) if inside.any() else None

    want = {s: (rv(s), rv(s + 600)) for s in range(0, 6_000, 300)}
    got = {r.window_start: (r.rv, r.target) for r in labelled_windows(feed).collect()}
    assert sorted(got) == [s for s, v in want.items() if None not in v]
    assert all(got[s] == pytest.approx(want[s]) for s in got)
    with pytest.raises(ValueError):
        labelled_windows(feed, 600, 250)


def test_linear_model_has_the_least_percentage_error(spark, sf0001):
    rng = np.random.default_rng(2)
    x = rng.uniform(0.001, 0.02, (200, 2))
    y = 0.001 + x @ [0.5, 0.3] + rng.uniform(0, 0.002, 200)
    rows = spark.createDataFrame([(float(t), *map(float, v)) for t, v in zip(y, x)], "target double, a double, b double")
    model = fit_relative(rows, ["a", "b"])
    want = np.linalg.lstsq(np.c_[np.ones(200), x] / y[:, None], np.ones(200), rcond=None)[0]
    assert [model.intercept, *model.coefficients] == pytest.approx(list(want), rel=1e-6)
    assert model.constant == pytest.approx((1 / y).sum() / (1 / y**2).sum()) and model.n == 200
    none = fit_relative(rows.limit(0), ["a", "b"])
    assert rows.select(none.forecast().alias("p")).where("p is not null").isEmpty()
    requests = spark.read.parquet(f"{sf0001}/test_requests.parquet")
    found = linear_rv_forecast(spark, sf0001)
    assert found.where("target is not null").count() == requests.count() == found.join(requests, "row_id").count()
