"""Readers for the market tables.

A data folder holds one Parquet dataset per table (``{folder}/{name}.parquet``; a
file or a directory of files, Hive-partitioned or not).  Every read declares its
schema, so a file cannot silently change a column's type, and Catalyst still gets
column pruning and predicate pushdown into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.functions.columns import finite
from tickfeatures.sources.schemas import PRICE_COLUMNS, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table exactly as stored, under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table under its declared schema with NaN/inf prices and targets read as NULL."""
    df = read_raw(spark, data_dir, name)
    fix = PRICE_COLUMNS.get(name, ())
    if not fix:
        return df
    return df.select(*[finite(c).alias(c) if c in fix else F.col(c) for c in df.columns])


class MarketTables:
    """Convenience accessor for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def book(self, split: str = "train") -> DataFrame:
        return read_table(self.spark, self.data_dir, f"book_{split}")

    def trades(self, split: str = "train") -> DataFrame:
        return read_table(self.spark, self.data_dir, f"trade_{split}")

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A label or request file stored as CSV with a header, under the declared schema of
    ``name`` (``train_targets`` or ``test_requests``), with NaN targets read as NULL."""
    df = spark.read.schema(SCHEMAS[name]).option("header", True).csv(path)
    fix = PRICE_COLUMNS.get(name, ())
    return df.select(*[finite(c).alias(c) if c in fix else F.col(c) for c in df.columns])
