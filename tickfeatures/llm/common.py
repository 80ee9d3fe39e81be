"""Helpers shared by the corpus operators: tables, stored intermediates, skew-safe lookups."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.session import job_dir

# A lookup table of at most this many rows is broadcast; larger ones are shuffled.
MAX_BROADCAST_ROWS = 50_000
# A key that holds more than this share of all rows is looked up apart from the rest,
# so at most 1 / HOT_SHARE such keys exist and their broadcast is bounded.
HOT_SHARE = 1 / 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the session's shared folder and reads it
    back: later steps start from the files, also after an executor is lost."""
    path = job_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, *made: str) -> list[Column]:
    """The columns of ``df`` whose names differ from those in ``made``, which a step is
    about to add.  As in Spark, case does not count; names may hold dots."""
    names = {name.lower() for name in made}
    return [F.col(quoted(c)) for c in df.columns if c.lower() not in names]


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], size: str, spread: str,
            how: str = "left", max_broadcast: int = MAX_BROADCAST_ROWS,
            hot_share: float = HOT_SHARE, width: Column | None = None) -> DataFrame:
    """Joins ``table``, which has each key once, to ``rows`` (``how``: left or inner).

    ``table`` should be stored, as it is read more than once; its column ``size`` says
    how many rows hold the key, and is kept.  A small table is broadcast.  Otherwise the
    few keys that hold a large share of the rows are broadcast, and their rows are dealt
    out by ``spread`` (a column with many values) instead of by the shared key.  For wide
    tables, lower ``max_broadcast`` and raise ``hot_share``: at most its inverse keys are hot.
    Where rows hold lists, ``width`` is the number of values in a row, and these are counted.
    """
    n, total = table.agg(F.coalesce(F.sum(F.lit(1) if width is None else width), F.lit(0)), F.coalesce(F.sum(size), F.lit(0))).first()
    if n <= max_broadcast:
        return rows.join(F.broadcast(table), keys, how)
    values = [c for c in table.columns if c not in keys]
    is_hot = F.col(size) > total * hot_share
    hot = table.where(is_hot).select(*keys, F.struct(*values).alias("_hot"))
    rest = table.where(~is_hot).select(*keys, F.lit(0).cast("long").alias("_salt"),
                                       F.struct(*values).alias("_rest"))
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt", F.when(F.col("_hot").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(spread)))
    joined = dealt.join(rest, [*keys, "_salt"], "left").withColumn("_found", F.coalesce("_hot", "_rest"))
    if how == "inner":
        joined = joined.where(F.col("_found").isNotNull())
    return joined.select(*keys, *[c for c in rows.columns if c not in keys],
                         *[F.col("_found")[c].alias(c) for c in values])


def row_keys(id_col: str, text: Column) -> dict[str, Column]:
    """Two hashes that together name a document, for joining results back to it.  Rows
    equal in id and text share them, and get the same result."""
    return {"_id_hash": F.xxhash64(id_col), "_text_hash": F.xxhash64(text)}


def labelled_sample(labels: DataFrame, label_col: str, id_col: str, max_rows: int) -> DataFrame:
    """``id`` and ``label`` (0.0 or 1.0) of at most about ``max_rows`` rows that have a
    label, picked by a hash of their ids; an id with several labels has their mean."""
    rows = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.avg(F.col(label_col).cast("double")).alias("label"))
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
