"""Approximate jobs stay within their stated error of a brute-force computation."""

import math
import statistics

import numpy as np

from tests.compare import duckdb_result
from tickfeatures.plans import report_jobs
from tickfeatures.plans.sql import reference_sql


def test_rv_quantiles_within_rank_slack(spark, sf001):
    rv = duckdb_result(reference_sql()["bucket_wap1_rv"], sf001)
    got = report_jobs.rv_quantiles_by_stock(spark, sf001).toPandas().set_index("stock_id")
    for stock, group in rv.groupby("stock_id"):
        values = np.sort(group.rv.to_numpy())
        n = len(values)
        row = got.loc[stock]
        assert row.n == n
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = max(1, math.ceil(p * n))
            slack = max(1, 0.01 * n)
            positions = np.flatnonzero(np.isclose(values, row[col], rtol=1e-12, atol=1e-15)) + 1
            assert len(positions) and np.min(np.abs(positions - exact)) <= slack, (stock, col)
