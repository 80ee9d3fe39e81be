"""Single operators checked against values worked out by hand."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickfeatures.functions.columns import segment
from tickfeatures.functions.stats import adjusted_skew, rmse, rmspe
from tickfeatures.operators import bucket_stats
from tickfeatures.operators.evaluation import BLEND_WEIGHTS, assign_folds, blend_members, cv_summary
from tickfeatures.operators.ordered import chunk_width, second_partials
from tickfeatures.operators.series import TRADE


def test_segment(spark):
    df = spark.createDataFrame([(s,) for s in (-1, 0, 299, 300, 599, 600)], "s int")
    assert [r[0] for r in df.select(segment("s")).collect()] == [-1, 0, 0, 1, 1, -1]


@pytest.mark.parametrize("values,expected", [([1, 2, 4, 9], 1.33093773), ([1, 2], None), ([2, 2, 2], 0.0)])
def test_adjusted_skew(spark, values, expected):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.agg(adjusted_skew("x")).first()[0]
    assert got == pytest.approx(expected, abs=1e-8) if expected is not None else got is None


def test_a_bucket_is_summed_up_in_few_rows(spark):
    trades = spark.range(60).selectExpr("1L AS stock_id", "5 AS time_id", "CAST(10 * id AS INT) AS seconds_in_bucket",
                                        "id AS seq", "1.0D + id AS price", "1L AS size", "1L AS order_count")
    assert second_partials(trades, TRADE, width=100).count() == 6
    for length, n in ((300, 30), (250, 25)):
        width = chunk_width((length,))
        found = bucket_stats.bucket_aggregates(second_partials(trades, TRADE, width=width), TRADE, tails=(length,), width=width)
        tail = bucket_stats.tail_prefix("trade", length)
        row = found.first()
        assert row["trade_time_id_count"] == 60 and row[f"{tail}_time_id_count"] == n
        assert row["trade_price_std"] == pytest.approx(statistics.stdev(range(60)))
        assert row[f"{tail}_price_std"] == pytest.approx(statistics.stdev(range(n)))


def test_bucket_rows_are_few_and_a_wild_first_tick_leaves_the_tail_exact(spark):
    # Invented trades: one huge order early on, then sizes that hardly differ.
    sizes = [3_000_000_000] + [100 + i % 3 for i in range(59)]
    trades = spark.createDataFrame([(1, 5, 10 * i, i, 1.0, size, 1) for i, size in enumerate(sizes)],
                                   "stock_id long, time_id int, seconds_in_bucket int, seq long, price double, size long, order_count long")
    partials = second_partials(trades, TRADE)
    assert partials.count() == 6
    spec = (("size", ("std",)), ("amount", ("std",)))
    row = bucket_stats.bucket_aggregates(second_partials(trades, TRADE, spec=spec), TRADE, spec=spec).first()
    assert row["trade_last_300_amount_std"] == pytest.approx(statistics.stdev(sizes[30:]), rel=1e-12)
    assert row["trade_amount_std"] == pytest.approx(statistics.stdev(sizes), rel=1e-12)


def test_volatility_alone_moves_no_stored_prices(spark):
    trades = spark.range(9).selectExpr("1L AS stock_id", "5 AS time_id", "CAST(id AS INT) AS seconds_in_bucket",
                                       "id AS seq", "1.0D + id AS price", "1L AS size", "1L AS order_count").localCheckpoint()
    spec = (("log_return", ("rv",)),)
    rv = bucket_stats.bucket_aggregates(second_partials(trades, TRADE, spec=spec), TRADE, spec=spec, tails=(), segment_series=())
    shuffled = rv._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "_lv_log_return" in shuffled
    assert rv.first()["trade_log_return_rv"] == pytest.approx(math.sqrt(sum(math.log((i + 2) / (i + 1)) ** 2 for i in range(8))))


def test_rmspe_and_rmse(spark):
    df = spark.createDataFrame([(1.0, 1.1), (2.0, 1.6), (4.0, 4.0)], "y double, p double")
    a, b = df.agg(rmspe("y", "p"), rmse("y", "p")).first()
    assert a == pytest.approx(0.12909944, abs=1e-8)
    assert b == pytest.approx(0.23804761, abs=1e-8)


def _quantile_frame(spark):
    return spark.createDataFrame([(float(v),) for v in (1, 2, 2, 2, 9)], "value double")


def test_blend_matches_members_by_key(spark):
    tree = spark.createDataFrame([("a", 0.01), ("b", 0.05)], "row_id string, prediction double")
    emb = spark.createDataFrame([("b", 0.01), ("a", 0.02)], "row_id string, prediction double")
    ae = spark.createDataFrame([("a", 0.03), ("b", None)], "row_id string, prediction double")
    got = {r["row_id"]: r["target"] for r in blend_members(
        {"tree": tree, "embedding": emb, "autoencoder": ae}, BLEND_WEIGHTS).collect()}
    assert got["a"] == pytest.approx(0.022, abs=1e-12)
    assert got["b"] is None


def test_folds_are_stable_and_balanced(spark):
    rows = spark.range(5000).select(F.concat_ws("-", F.col("id") % 112, F.col("id")).alias("row_id"),
                                    F.lit(0.01).alias("target"))
    a = assign_folds(rows, 1024).toPandas().sort_values("row_id")
    b = assign_folds(rows.repartition(7), 1024).toPandas().sort_values("row_id")
    assert list(a.fold) == list(b.fold)
    share = a.fold.value_counts(normalize=True)
    assert set(share.index) == {0, 1, 2, 3, 4}
    assert np.all(np.abs(share - 0.2) < 0.02)


def test_zero_or_missing_targets_are_left_out(spark):
    rows = spark.createDataFrame([("a", 0.0), ("b", None), ("c", 0.5)], "row_id string, target double")
    assert [r.row_id for r in assign_folds(rows, 1).collect()] == ["c"]


def test_cv_summary_averages_folds_unweighted(spark):
    df = spark.createDataFrame([(0, 1.0, 1.1), (0, 2.0, 2.0), (1, 4.0, 2.0)],
                               "fold int, target double, prediction double")
    rows = {r["fold"]: r for r in cv_summary(df).collect()}
    assert rows[0]["rmspe"] == pytest.approx(math.sqrt(0.01 / 2))
    assert rows[1]["rmspe"] == pytest.approx(0.5)
    assert rows[None]["rmspe"] == pytest.approx((math.sqrt(0.005) + 0.5) / 2)
    assert rows[None]["n"] == 3


def test_rmspe_evaluator_skips_zero_targets(spark):
    from tickfeatures.operators.evaluation import RmspeEvaluator

    df = spark.createDataFrame([(1.0, 1.1), (2.0, 1.6), (4.0, 4.0), (0.0, 3.0)], "target double, prediction double")
    assert RmspeEvaluator().evaluate(df) == pytest.approx(0.12909944, abs=1e-8)


def test_csv_labels_read_with_declared_types(spark, tmp_path):
    from tickfeatures.sources.tables import read_csv_table

    path = tmp_path / "labels.csv"
    path.write_text("stock_id,time_id,target\n0,5,0.004\n1,5,NaN\n")
    rows = read_csv_table(spark, str(path), "train_targets").collect()
    assert rows[0]["stock_id"] == 0 and rows[0]["target"] == pytest.approx(0.004)
    assert rows[1]["target"] is None


@pytest.mark.parametrize("together", [5, 40, 10**9])
def test_a_bucket_is_compared_with_the_one_before_it_across_ranges(spark, monkeypatch, together):
    monkeypatch.setattr(bucket_stats, "TIMES_TOGETHER", together)
    # Made up for the test: a stock whose buckets are far apart, some of them without a first half.
    rows = [(1, t, 0, (t // 5) % 2, 1, None, 2.0, t / 10) for t in (-5, 0, 5, 10, 15, 200, 205, 900)] + [(2, 5, 0, 0, 1, None, None, 4.0)]
    halves = spark.createDataFrame(rows, ", ".join([
        "stock_id long, time_id int", *[f"`_seg_{k}_rows` long" for k in (-1, 0, 1)],
        *[f"`_seg_{k}_log_return_rv` double" for k in (-1, 0, 1)]]))
    found = bucket_stats.rv_change(halves, TRADE, ("log_return",)).collect()
    change = {(r.stock_id, r.time_id): r.trade_log_return_rv_diff for r in found}
    want, before = {(2, 5): None}, None
    for _, t, _, has_first, _, _, first, second in rows[:-1]:
        previous = first if has_first else before
        want[1, t] = None if previous is None else pytest.approx(second - previous)
        before = second
    assert change == want and len(found) == len(rows)
