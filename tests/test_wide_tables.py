"""The wide model tables: their columns, and context and cluster values worked out again."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickfeatures.operators.context import cluster_means, with_clusters, with_context
from tickfeatures.plans import feature_jobs
from tickfeatures.plans.tables import CONTEXT_FEATURES, TREE_FEATURES

KEYS = ["row_id", "stock_id", "time_id"]


def test_context_of_a_small_table(spark):
    rows = spark.createDataFrame([(0, 5, 1.0), (1, 5, 2.0), (2, 5, 4.0), (0, 11, 3.0), (1, 11, None)],
                                 "stock_id long, time_id int, v double")
    got = {(r.stock_id, r.time_id): r for r in with_context(rows, ("v",)).collect()}
    assert len(got) == 5
    r = got[0, 5]
    assert r.time_id_v_mean == pytest.approx(7 / 3) and r.time_id_v_std == pytest.approx(math.sqrt(7 / 3))
    assert r.stock_id_v_mean == 2.0 and r.stock_id_v_std == pytest.approx(math.sqrt(2)) and r.stock_id_v_skew is None
    assert got[1, 11].time_id_v_mean == 3.0 and got[1, 11].time_id_v_std is None


def test_cluster_means_of_a_small_table(spark):
    rows = spark.createDataFrame([(0, 5, 1.0, 10.0), (1, 5, 3.0, 20.0), (2, 5, 4.0, 30.0), (9, 5, 99.0, 99.0)],
                                 "stock_id long, time_id int, v double, w double")
    clusters = spark.createDataFrame([(0, 0), (1, 0), (2, 1)], "stock_id long, cluster int")
    means = cluster_means(rows, clusters, [0, 1, 2], ("v", "w")).collect()
    assert [tuple(r) for r in means] == [(5, 2.0, 4.0, None, 15.0, 30.0, None)]
    attached = {r.stock_id: r for r in with_clusters(rows, clusters, [0, 1, 2], ("v", "w")).collect()}
    assert attached[9].cluster is None and attached[9].v_c0 == 2.0 and attached[2].cluster == 1


def test_tree_tables_have_104_features(spark, sf0001):
    assert len(TREE_FEATURES) == len(set(TREE_FEATURES)) == 104
    train = feature_jobs.tree_training_table(spark, sf0001)
    assert train.columns == [*KEYS, "target", *TREE_FEATURES]
    assert train.count() == feature_jobs.load_train_targets(spark, sf0001).count()
    score = feature_jobs.tree_scoring_table(spark, sf0001)
    assert score.columns == [*KEYS, *TREE_FEATURES]
    assert score.count() == feature_jobs.load_test_requests(spark, sf0001).count()


def test_trade_ticks_show_infinite_prices_and_compute_nothing_from_them(spark, sf0001, tmp_path):
    # Made up for the test: three trades of one bucket.
    stored = pq.read_schema(f"{sf0001}/trade_train.parquet")
    rows = {"stock_id": [0] * 3, "time_id": [5] * 3, "seconds_in_bucket": [1, 2, 3],
            "price": [1.0, math.inf, math.nan], "size": [2] * 3, "order_count": [1] * 3, "seq": [1, 2, 3]}
    pq.write_table(pa.table({c: pa.array(v, stored.field(c).type) for c, v in rows.items()}), tmp_path / "trade_train.parquet")
    got = {r.seq: r for r in feature_jobs.trade_tick_features(spark, str(tmp_path)).collect()}
    assert (got[1].price, got[1].amount) == (1.0, 2.0)
    assert (got[2].price, got[2].amount, got[2].log_return, got[2].size_div_order_count) == (math.inf, None, None, None)
    assert (got[3].price, got[3].amount, got[3].log_return) == (None, None, None)
