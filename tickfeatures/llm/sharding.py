"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard scores every key; the highest score takes the record.  A shard's score does
not depend on the other shards, so adding one moves only the records that it wins, and
removing one moves only its own.  A shard of twice the weight takes twice the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfeatures.llm.common import other_columns, quoted, read_table, stored

N_SHARDS = 40
# Bytes that a stored record needs besides its text.
RECORD_OVERHEAD = 16
# Rows that are numbered together in one window group.
ROWS_PER_SLOT_GROUP = 5_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a key.  A null key counts as one value."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")

    def score(shard: int, weight: float) -> Column:
        # A uniform number in (0, 1) from the top 52 bits of the hash.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / F.lit(float(2**52))
        return F.struct((-F.log(u) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    costs = [score(i, w) for i, w in enumerate(weights)]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], key_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the record's place in its shard, from 0 without gaps.

    Equal keys share a shard, null counts as one key, and repeated rows take a slot each.
    Columns already named ``shard`` or ``slot`` are replaced.  A shard's records are
    numbered in groups of bounded size, whose offsets come from the groups' counts.
    """
    per_group = ROWS_PER_SLOT_GROUP * len(weights)
    groups = -(-docs.count() // per_group) or 1
    # Hashing the other columns too spreads a key that many rows share.
    plain = [F.col(quoted(c)) for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    placed = docs.select(
        F.struct(*other_columns(docs, "shard", "slot")).alias("row"),
        F.col(key_col).alias("key"), rendezvous_shard(F.col(key_col), weights).alias("shard"),
        F.pmod(F.xxhash64(*plain), F.lit(groups)).alias("part"))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    placed = stored(placed.select("row", "shard", "part", rank.alias("rank")), "slots")
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.join(offsets, ["shard", "part"]).select(
        "row.*", "shard", (F.col("offset") + F.col("rank") - 1).cast("long").alias("slot"))


def write_shards(docs: DataFrame, weights: list[float], path: str, key_col: str = "doc_id") -> None:
    """Writes ``docs`` as one folder for each shard (``shard=0``, ``shard=1``, ...)."""
    docs.withColumn("shard", rendezvous_shard(F.col(key_col), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40, and its shard once one more is added."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = assign_shards(docs, [1.0] * N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (N_SHARDS + 1)).alias("grown_shard"))
