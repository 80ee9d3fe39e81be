"""Removal of lines that many documents share (menus, notices, boilerplate).

Line counts live in levelled sorted runs, like a log-structured merge tree: every batch
of documents adds one run of (line hash, documents), and when a level has collected
``FAN_IN`` runs they are merged into one run of the next level.  A new batch is first
anti-joined with the merged runs' common lines: those are decided and need no more
counting, so the most frequent lines stop taking part.  Lines are compared by a 64-bit
hash of the line without white space at its ends and with A to Z in lower case.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import ascii_lower, look_up, other_columns, read_table, row_keys, stored

FAN_IN = 4
MIN_DOCS = 10
# Runs that a table given as a whole is added in.
BATCHES = 8
WHITE_SPACE = " \t\n\x0b\f\r"


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, with_id: bool = False) -> DataFrame:
    """Each document's line hashes, in order; null for a line of white space only.  Its
    id is added as ``first``, if asked for."""
    text = F.coalesce(text_col, F.lit(""))

    def key(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    return docs.select(*[c.alias(n) for n, c in row_keys(id_col, text).items()],
                       *[F.col(id_col).alias("first")] * with_id,
                       F.transform(F.split(ascii_lower(text), "\n"), key).alias("lines"))


class LineRuns:
    """Documents counted for each line hash, in levelled sorted runs; a line is common once
    ``min_docs`` documents hold it, and is not counted further.

    With ``keep_first`` the runs also hold each line's smallest document id, and that
    document keeps the line however many others share it.  Common lines then stay in
    later batches, as these may hold a smaller id.
    """

    def __init__(self, min_docs: int = MIN_DOCS, keep_first: bool = False) -> None:
        self.min_docs = min_docs
        self.keep_first = keep_first
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame, batches: int = 1) -> None:
        """Adds ``hashed_lines`` as ``batches`` runs, all written by one job."""
        first = ["first"] if self.keep_first else []
        each = lines.select(F.pmod("_id_hash", F.lit(batches)).alias("batch"), *first,
                            F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
        counts = each.groupBy("line", "batch").agg(
            F.count(F.lit(1)).alias("n_docs"), *[F.min(c).alias(c) for c in first])
        runs = stored(counts.sortWithinPartitions("batch", "line"), "line-runs")
        for batch in range(batches):
            run = runs.where(F.col("batch") == batch).drop("batch")
            merged = [] if self.keep_first else [r for level in self.levels[1:] for r in level]
            if merged:
                decided = reduce(DataFrame.unionAll, merged).where(F.col("n_docs") >= self.min_docs)
                run = run.join(decided, "line", "left_anti")
            self.levels[0].append(run)
            self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN_IN:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                merged = stored(_merge(runs).sortWithinPartitions("line"), "line-runs")
                self.levels[level + 1].append(merged)
                self.levels[level] = []

    def common(self) -> DataFrame:
        """The lines found in at least ``min_docs`` documents of all batches.  Their
        ``n_docs`` leaves out the documents added after a line was known to be common."""
        return _merge([run for runs in self.levels for run in runs]).where(F.col("n_docs") >= self.min_docs)


def _merge(runs: list[DataFrame]) -> DataFrame:
    first = [F.min("first").alias("first")] if "first" in runs[0].columns else []
    return reduce(DataFrame.unionAll, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"), *first)


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, id_col: str = "doc_id",
                      text_col: str = "text", runs: LineRuns | None = None, max_share: float = 1.0) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, and with
    ``n_lines`` (before dropping) and ``n_dropped``.

    ``runs`` may hold the lines of earlier tables; those of ``docs`` are added to it.  Its
    own ``min_docs`` then counts, and it says whether a line's first document keeps it;
    rows that share that id all do.
    A null or empty text is one empty line and becomes an empty text.  A line repeated in
    one document counts once, a repeated row counts each time, and lines of white space
    only always stay.  A text that would lose more than ``max_share`` of its characters keeps
    all its lines.  Columns already named ``n_lines`` or ``n_dropped``, in capitals or not, are replaced.
    """
    runs = runs or LineRuns(min_docs)
    lines = stored(hashed_lines(docs, id_col, text_col, runs.keep_first), "hashed-lines")
    runs.add(lines, BATCHES)
    common = stored(runs.common(), "common-lines")
    places = lines.select("_id_hash", "_text_hash", F.posexplode("lines").alias("at", "line"))
    hits = look_up(places.where("line is not null"), common, ["line"], "n_docs", "_id_hash", "inner")
    if runs.keep_first:
        hits = hits.where(F.xxhash64("first") != F.col("_id_hash"))
    dropped = hits.groupBy("_id_hash", "_text_hash").agg(F.collect_set("at").alias("_dropped"))

    text = F.coalesce(text_col, F.lit(""))
    found = docs.select(F.struct(*other_columns(docs)).alias("row"), text.alias("_text"),
                        *[c.alias(n) for n, c in row_keys(id_col, text).items()]).join(
        dropped, ["_id_hash", "_text_hash"], "left")
    split = found.withColumn("_lines", F.split("_text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    rest = F.array_join(F.transform(kept, lambda at: F.get("_lines", at)), "\n")
    split = split.withColumn("_rest", F.when(F.col("_dropped").isNotNull(), rest))
    if max_share < 1:
        is_copy = F.length("_rest") < F.length("_text") * F.lit(1 - max_share)
        split = split.withColumn("_rest", F.when(~is_copy, F.col("_rest")))
    return split.select(
        *[F.coalesce("_rest", "_text").alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_rest").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
