"""Writers for job outputs: forecast files, importance files and report tables.

Writes go to a folder the caller names (usually under ``session.job_dir``).  Every
writer overwrites its target, so rerunning a job after a failure gives the same
files, and each returns the written data read back under its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

FORECAST_SCHEMA = StructType([StructField("row_id", StringType()), StructField("target", DoubleType())])
IMPORTANCE_SCHEMA = StructType([StructField("feat", StringType()), StructField("score", DoubleType())])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header.  ``single_file`` funnels the rows through one task, so use it
    only for outputs of bounded size (forecasts per request, importance per feature)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def write_forecasts(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Writes ``row_id,target`` as CSV with a header and returns the file's rows."""
    write_csv(df.select("row_id", "target"), path, single_file)
    return read_csv(df.sparkSession, path, FORECAST_SCHEMA)


def write_importance(df: DataFrame, path: str) -> DataFrame:
    """Writes ``feat,score`` as one CSV file with a header, sorted by descending score."""
    ordered = df.select("feat", "score").orderBy(df["score"].desc(), df["feat"].asc())
    write_csv(ordered, path, single_file=True)
    return read_csv(df.sparkSession, path, IMPORTANCE_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes Parquet (optionally partitioned) and returns the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
