"""Models learn a planted signal, survive save and load, and have correct gradients."""

import os
import shutil
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickfeatures import session
from tickfeatures.plans.feature_jobs import load_train_targets


def _planted(spark, n=600, seed=7):
    """Targets proportional to a hidden volatility that two features observe with noise."""
    rng = np.random.default_rng(seed)
    vol = rng.lognormal(mean=-5.5, sigma=0.5, size=n)
    x1 = np.log(vol) + rng.normal(0, 0.1, n)
    x2 = rng.normal(0, 1, n)
    stock = rng.integers(0, 6, n)
    rows = [(f"{s}-{i}", int(s), i, float(v * rng.uniform(0.9, 1.1)), int(s), float(a), float(b))
            for i, (s, v, a, b) in enumerate(zip(stock, vol, x1, x2))]
    return spark.createDataFrame(
        rows, "row_id string, stock_id long, time_id int, target double, stock_id_idx int, x1 double, x2 double")


def _rmspe(y, p):
    return float(np.sqrt(np.mean(((y - p) / y) ** 2)))


@pytest.fixture(scope="module")
def market(sf001, tmp_path_factory):
    """A copy of the tables whose order book can receive further files."""
    folder = tmp_path_factory.mktemp("market")
    for name in ("book_test", "trade_train", "trade_test", "train_targets", "test_requests"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    (folder / "book_train.parquet").mkdir()
    shutil.copyfile(os.path.join(sf001, "book_train.parquet"), folder / "book_train.parquet" / "first.parquet")
    return str(folder)


def test_the_package_is_shipped_once_by_models_that_train_side_by_side(spark, monkeypatch):
    shipped = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _, path: (time.sleep(0.2), shipped.append(path)))
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(session.ship_package, [spark] * 5))
    assert len(shipped) == 1
