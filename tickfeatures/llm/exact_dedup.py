"""Exact deduplication by progressive refinement.

Texts are compared by length first, then by a hash of their beginning, and only texts
that still share both with another text are hashed in full.  Two texts are equal when
they are identical after lower-casing A to Z; of equal texts the row with the largest
id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import ascii_lower, look_up, read_table, stored

PREFIX_CHARS = 200


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``text_sha256`` is the digest of the normalised text; texts that the length or the
    prefix already shows to be unique have none, unless ``digest_all`` asks for it.

    A null text counts as empty.  Repeated rows are counted each; if the row that stays
    is itself repeated, every repetition is marked kept (``keep_one`` drops them).  Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = rows.withColumn("_bytes", F.octet_length("_text"))
    lengths = stored(rows.groupBy("_bytes").agg(F.count(F.lit(1)).alias("_n1")).where("_n1 > 1"), "lengths")
    prefix = F.xxhash64(ascii_lower(F.substring("_text", 1, PREFIX_CHARS)))
    rows = look_up(rows, lengths, ["_bytes"], "_n1", "_id").withColumn(
        "_prefix", F.when(F.col("_n1") > 1, prefix))
    begins = (rows.where("_n1 > 1").groupBy("_bytes", "_prefix").agg(F.count(F.lit(1)).alias("_n2"))
              .where("_n2 > 1"))
    begins = stored(begins, "prefixes")
    rows = look_up(rows, begins, ["_bytes", "_prefix"], "_n2", "_id")
    digest = F.sha2(ascii_lower(F.col("_text")), 256)
    hashed = stored(rows.select(
        "_id", (F.col("_n2") > 1).alias("_open"),
        (digest if digest_all else F.when(F.col("_n2") > 1, digest)).alias("text_sha256")), "digests")
    groups = (hashed.where("_open").groupBy("text_sha256")
              .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    found = look_up(hashed, stored(groups, "groups"), ["text_sha256"], "group_size", "_id")
    keep_id = F.coalesce("keep_id", "_id")
    return found.select(
        F.col("_id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")), "left_semi").dropDuplicates([id_col])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return duplicate_groups(read_table(spark, data_dir, "documents"), digest_all=True)
