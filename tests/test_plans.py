"""Physical plans have the shape the design relies on at scale."""

from tickfeatures.plans import feature_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wap1_rv_reads_only_level_one_columns(spark, sf001):
    plan = _plan(feature_jobs.bucket_wap1_rv(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "bid_price1" in scan and "ask_size1" in scan
    assert "bid_price2" not in scan and "ask_size2" not in scan


def test_ticks_are_shuffled_once_by_bucket_and_chunk(spark, sf001):
    plan = _plan(feature_jobs.book_features(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    tick_level = [e for e in exchanges if "_chunk" in e]
    assert len(tick_level) == 1, exchanges
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_target_stock_filter_is_a_semi_join(spark, sf001):
    plan = _plan(feature_jobs.restrict_ticks_to_target_stocks(spark, sf001))
    assert "LeftSemi" in plan


def test_ticks_are_not_shuffled_by_stock_alone(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(feature_jobs.restrict_ticks_to_target_stocks(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
