"""Ingestion of raw tick files into one table partitioned by split and stock.

Raw files are read with their own schema and every declared column is converted
with ``try_cast``, so a value that cannot take its declared type is caught per row
instead of failing the read.  Rows with a NULL key (stock_id, time_id,
seconds_in_bucket, seq) or a failed or lossy conversion go to a quarantine table as
they came, with a reason; the rest keep one row per ``seq`` within a split, with NaN prices stored as NULL and
every other value unchanged.

The table is range-partitioned by (split, stock, bucket, second, seq) before the
write: repeated rows meet in one task and are dropped there without another
shuffle, each task writes a contiguous key range (few files per stock folder), and a
hot stock is spread over several tasks by the range boundaries.  The write replaces
the target folder, so a rerun, or a resumed run after a stop, yields the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickfeatures.sources.schemas import BOOK_PRICE_COLUMNS, BOOK_SCHEMA, TRADE_SCHEMA

KEY_COLUMNS = ("stock_id", "time_id", "seconds_in_bucket", "seq")
SCHEMAS = {"book": (BOOK_SCHEMA, BOOK_PRICE_COLUMNS), "trade": (TRADE_SCHEMA, ("price",))}


def _converted(raw: DataFrame, schema: StructType) -> tuple[list[Column], list[Column]]:
    """Declared columns converted with try_cast, and a failure reason per column."""
    values, reasons = [], []
    for f in schema.fields:
        if f.name not in raw.columns:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
            reasons.append(F.lit(f"missing column {f.name}"))
            continue
        src = F.col(f.name)
        value = src.try_cast(f.dataType)
        values.append(value.alias(f.name))
        # 1.5 can be cast to an integer, but does not survive it.
        lossy = ~value.try_cast("double").eqNullSafe(src.try_cast("double"))
        reasons.append(F.when(src.isNotNull() & (value.isNull() | lossy),
                              F.lit(f"{f.name} is not {f.dataType.simpleString()}")))
    for k in KEY_COLUMNS:
        if k in raw.columns:
            reasons.append(F.when(F.col(k).isNull(), F.lit(f"{k} is null")))
    return values, reasons


def check_ticks(raw: DataFrame, kind: str, split: str) -> DataFrame:
    """Declared columns plus ``split``, ``_reason`` (NULL for a valid row) and ``_raw``, the
    values as they came, as text."""
    schema, _ = SCHEMAS[kind]
    values, reasons = _converted(raw, schema)
    as_text = [(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast("string").alias(f.name)
               for f in schema.fields]
    return raw.select(F.lit(split).alias("split"), *values, F.coalesce(*reasons).alias("_reason"),
                      F.struct(*as_text).alias("_raw"))


def ingest_ticks(spark: SparkSession, sources: dict[str, str], kind: str, table_dir: str,
                 quarantine_dir: str, n_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Checks the raw files of each split and writes the tick table and the quarantine.

    ``sources`` maps a split name ('train', 'test') to a Parquet path.  Returns the
    stored table and the stored quarantine, read back.
    """
    schema, prices = SCHEMAS[kind]
    checked = None
    for split, path in sources.items():
        part = check_ticks(spark.read.parquet(path), kind, split)
        checked = part if checked is None else checked.unionByName(part)
    columns = ["split", *[f.name for f in schema.fields]]

    bad = checked.where(F.col("_reason").isNotNull()).select(
        "split", "_raw.*",
        F.col("_reason").alias("reason"))
    bad.write.mode("overwrite").partitionBy("split").parquet(quarantine_dir)

    good = checked.where(F.col("_reason").isNull()).select(
        "split", *[F.nullif(f.name, F.lit(float("nan"))).alias(f.name) if f.name in prices else F.col(f.name)
                   for f in schema.fields])
    order = ["split", "stock_id", "time_id", "seconds_in_bucket", "seq"]
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = good.repartitionByRange(n, *order)
    distinct = ranged.dropDuplicates(["split", "stock_id", "time_id", "seconds_in_bucket", "seq"])
    (distinct.sortWithinPartitions(*order).write.mode("overwrite")
     .partitionBy("split", "stock_id").parquet(table_dir))

    table = spark.read.parquet(table_dir).select(*[F.col(c).cast(_type(schema, c)) for c in columns])
    quarantine = spark.read.schema(bad.schema).parquet(quarantine_dir)
    return table, quarantine


def _type(schema: StructType, name: str):
    if name == "split":
        return "string"
    return schema[name].dataType


def default_sources(data_dir: str, kind: str) -> dict[str, str]:
    prefix = "book" if kind == "book" else "trade"
    return {split: os.path.join(data_dir, f"{prefix}_{split}.parquet") for split in ("train", "test")}
