"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("book_train", "book_test", "trade_train", "trade_test", "train_targets",
          "test_requests", "stock_clusters")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if hasattr(a, "__len__") and not isinstance(a, str):
        return (hasattr(b, "__len__") and len(a) == len(b)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)))
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (float, int)) and isinstance(b, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys, na_position="first").reset_index(drop=True).astype(object)
    w = want.sort_values(keys, na_position="first").reset_index(drop=True).astype(object)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c], w[c])):
            if not _close(a, b, rel, abs_tol):
                bad.append((c, [g.loc[i, k] for k in keys], a, b))
                break
    assert not bad, bad[:10]
