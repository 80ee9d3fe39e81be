"""Ingestion quarantines bad rows, stores NaN prices as NULL and reruns to the same table."""

import os
import tempfile

from tickfeatures.sources.ingest import ingest_ticks


def test_quarantine_dedup_and_rerun(spark):
    scratch = tempfile.mkdtemp(prefix="tickfeatures-ingest-")
    # Made-up raw trade files for the test: one price is text, one seq is missing,
    # one price is NaN, and one row is stored twice.
    train = spark.createDataFrame(
        [(1, 5, 10, "1.01", 100, 2, 1), (1, 5, 11, "abc", 10, 1, 2), (1, 5, 12, "1.02", 5, None, None),
         (2, 5, 13, "NaN", 7, 1, 3), (2, 5, 13, "NaN", 7, 1, 3)],
        "stock_id long, time_id int, seconds_in_bucket int, price string, size long, order_count long, seq long")
    test = spark.createDataFrame([(1, 9, 650, 0.0, 0, 0, 1)],
                                 "stock_id long, time_id int, seconds_in_bucket int, price double, size long, "
                                 "order_count long, seq long")
    sources = {}
    for split, df in (("train", train), ("test", test)):
        sources[split] = os.path.join(scratch, f"trade_{split}.parquet")
        df.write.parquet(sources[split])

    runs = []
    for _ in range(2):
        table, quarantine = ingest_ticks(spark, sources, "trade", os.path.join(scratch, "table"),
                                         os.path.join(scratch, "quarantine"))
        runs.append(sorted(tuple(r) for r in table.collect()))
    assert runs[0] == runs[1]
    rows = {(r[0], r[-1]): r for r in runs[0]}
    assert set(rows) == {("train", 1), ("train", 3), ("test", 1)}
    assert rows[("train", 1)][4] == 1.01
    assert rows[("train", 3)][4] is None
    assert rows[("test", 1)][3] == 650 and rows[("test", 1)][5] == 0
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["price is not double", "seq is null"]
    folders = sorted(f for f in os.listdir(os.path.join(scratch, "table")) if "=" in f)
    assert folders == ["split=test", "split=train"]
    stocks = sorted(f for f in os.listdir(os.path.join(scratch, "table", "split=train")) if "=" in f)
    assert stocks == ["stock_id=1", "stock_id=2"]


def test_lossy_values_are_quarantined_as_they_came_and_infinite_prices_stay(spark, tmp_path):
    rows = [(1, 5, "1", 0, float("inf")), (1, 5, "1.5", 1, 1.0), (1, 5, "x", 2, 1.0), (1, 5, "2", 3, float("nan"))]
    raw = spark.createDataFrame(rows, "stock_id long, time_id int, seconds_in_bucket string, seq long, price double")
    raw = raw.selectExpr("*", "10L AS size", "1L AS order_count")
    raw.write.parquet(str(tmp_path / "raw"))
    table, quarantine = ingest_ticks(spark, {"train": str(tmp_path / "raw")}, "trade",
                                     str(tmp_path / "table"), str(tmp_path / "bad"))
    assert {r.seq: r.price for r in table.collect()} == {0: float("inf"), 3: None}
    assert {r.seq: r.seconds_in_bucket for r in quarantine.collect()} == {"1": "1.5", "2": "x"}
