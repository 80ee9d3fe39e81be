"""Ingestion jobs: raw tick files of both splits into one checked, partitioned table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickfeatures.session import stable_job_dir
from tickfeatures.sources.ingest import default_sources, ingest_ticks


def _ingest(spark: SparkSession, data_dir: str, kind: str, name: str) -> DataFrame:
    root = stable_job_dir(spark, name, data_dir)
    table, _ = ingest_ticks(spark, default_sources(data_dir, kind), kind,
                            os.path.join(root, "table"), os.path.join(root, "quarantine"))
    return table


def ingest_book_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-book snapshots of both splits, checked and stored partitioned by split and stock."""
    return _ingest(spark, data_dir, "book", "ingest_book_ticks")


def ingest_trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of both splits, checked and stored partitioned by split and stock."""
    return _ingest(spark, data_dir, "trade", "ingest_trade_ticks")
