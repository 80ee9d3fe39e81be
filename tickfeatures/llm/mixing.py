"""Mixing sources to target weights by weighted fair queueing.

Each source gets a target number of words from its weight.  Its documents queue in a
shuffled order, and a document's virtual finish time is the number of words queued up to
its end, divided by the target.  A source whose target is larger than itself queues again.
The mix is the queue of all sources in the order of these times, cut off where the total
budget is used up; at time 1 every source has had its target.

Rows are split by hash into parts of bounded size within each source, and the merged queue
into ranges of virtual time, so neither a large source nor the whole table is ever sorted
in one task.  Only the range in which the budget ends has to be searched row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfeatures.llm.common import look_up, other_columns, quoted, read_table, stored

BUDGET_SHARE = 1.5
MAX_USES = 2
# Sources in the order of their names weigh this much in turn, if no weights are given.
WEIGHTS_IN_TURN = (5.0, 2.0, 1.0)
# Rows that are put in order together.
ROWS_PER_PART = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """A text that is never null and differs for every source, null included."""
    return F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source.cast("string")))


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS_IN_TURN,
                    source_col: str = "source") -> DataFrame:
    """``source`` and ``weight`` for every source: ``weights`` repeated over the sources in
    code-point order, null last."""
    source = F.col(source_col).cast("string")
    names = stored(docs.select(source.alias("source")).distinct(), "source-names")
    numbered = names.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    return docs.sparkSession.createDataFrame(
        numbered.map(lambda row: (row[0][0], float(weights[row[1] % len(weights)]))), "source string, weight double")


def source_targets(sources: DataFrame, budget: float, max_uses: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: a share of ``budget`` by
    weight, at most ``max_uses`` times the source's size.  What that limit leaves over is
    shared among the other sources until none is above its own."""
    limit, weight = F.col("source_size") * F.lit(float(max_uses)), F.col("weight")
    per_weight = 0.0
    while True:
        is_full = limit <= weight * F.lit(per_weight)
        full, open_weight = sources.agg(F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0.0)),
                                        F.sum(F.when(~is_full, weight))).first()
        if not open_weight:
            return sources.withColumn("target", F.when(weight > 0, limit).otherwise(0.0))
        raised = (budget - full) / open_weight
        if raised <= per_weight * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, weight * F.lit(per_weight)))
        per_weight = raised


def _finish_times(n_uses: int | Column) -> Column:
    """The virtual finish time of each of a document's first uses, at least one."""
    one_pass = F.try_divide("source_size", "target")
    return F.transform(F.sequence(F.lit(0), n_uses - F.lit(1)), lambda use: F.col("finish") + use * one_pass)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
                max_uses: int = MAX_USES, size_col: str = "size", source_col: str = "source",
                seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``uses`` (how often the mix takes the
    document) and ``finish`` (virtual time of its first use).

    ``weights`` has one row for each ``source`` with its ``weight``; a source that it lacks,
    or with a weight of null or below 0, gets nothing.  The budget is ``budget_share`` times
    the words of all documents.  A null source is a source of its own, and a null or negative
    ``size_col`` counts as 0; documents of size 0 are never taken.  Repeated rows queue one after the
    other.  Existing columns of the four names are replaced.  The same rows give the same mix.

    The rows are written once on the way with all their columns: leave out long texts and
    join them by id where that matters.
    """
    weights = weights_in_turn(docs, source_col=source_col) if weights is None else weights
    plain = [F.col(quoted(c)) for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    rows = docs.select(
        F.struct(*other_columns(docs, "source_size", "target", "uses", "finish")).alias("row"),
        source_key(F.col(source_col)).alias("key"), F.xxhash64(*plain, F.lit(seed)).alias("shuffle"),
        F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long").alias("words"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("words").alias("source_size"))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    sources = stored(sizes.join(weights.select(source_key(F.col("source")).alias("key"), "weight"), "key", "left")
                     .withColumn("weight", weight), "source-sizes")
    n_docs, total = sources.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    budget = budget_share * total
    sources = stored(source_targets(sources, budget, max_uses), "source-targets")

    rows = look_up(rows, sources.drop("weight"), ["key"], "n_docs", "shuffle")
    parts = F.ceil(F.col("n_docs") / F.lit(ROWS_PER_PART))
    in_part = Window.partitionBy("key", "part").orderBy("shuffle", "words").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(rows.withColumn("part", F.pmod("shuffle", parts)).withColumn("queued", F.sum("words").over(in_part)),
                    "queued-documents")
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("key", "part").agg(F.sum("words").alias("part_words")).select(
        "key", "part", F.coalesce(F.sum("part_words").over(before), F.lit(0)).alias("offset"))
    queued = placed.join(offsets, ["key", "part"]).withColumn("finish", F.when(
        (F.col("words") > 0) & (F.col("target") > 0), F.try_divide(F.col("offset") + F.col("queued"), "target")))

    n_ranges = max(1, math.ceil(n_docs * max_uses / ROWS_PER_PART))
    is_taken = _budget_end(queued, budget, n_ranges, max_uses)
    uses = F.size(F.filter(_finish_times(max_uses), lambda finish: is_taken(finish, F.col("shuffle"))))
    return queued.select("row.*", "source_size", "target",
                         F.when(F.col("finish").isNull(), 0).otherwise(uses).alias("uses"), "finish")


def _budget_end(queued: DataFrame, budget: float, n_ranges: int, max_uses: int):
    """A test whether a use with a finish time and shuffle key comes before the budget ends."""
    def time_range(finish: Column) -> Column:
        return F.floor(finish * F.lit(n_ranges))

    uses = queued.where("finish is not null").select(
        F.explode(_finish_times(max_uses)).alias("finish"), "shuffle", "words")
    uses = uses.withColumn("range", time_range(F.col("finish")))
    up_to = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = uses.groupBy("range").agg(F.sum("words").alias("words")).withColumn("total", F.sum("words").over(up_to))
    last = ranges.where(F.col("total") > F.lit(budget)).orderBy("range").first()
    if last is None:
        return lambda finish, shuffle: F.lit(True)
    in_order = Window.orderBy("finish", "shuffle").rowsBetween(Window.unboundedPreceding, 0)
    fits = uses.where(F.col("range") == last.range).withColumn("total", F.sum("words").over(in_order)).where(
        F.col("total") <= F.lit(budget - (last.total - last.words)))
    end = fits.agg(F.max(F.struct("finish", "shuffle"))).first()[0]

    def is_taken(finish: Column, shuffle: Column) -> Column:
        earlier = time_range(finish) < F.lit(last.range)
        if end is None:
            return earlier
        return earlier | (finish < F.lit(end.finish)) | ((finish == F.lit(end.finish)) & (shuffle <= F.lit(end.shuffle)))

    return is_taken


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document in ``mix_sources``' result, sorted by its virtual
    finish time, in which every stretch holds the sources in their target proportions."""
    return mixed.where("uses > 0").select(
        *other_columns(mixed, "finish", "uses"), F.explode(_finish_times(F.col("uses"))).alias("finish")).orderBy("finish")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("uses")).cast("long").alias("taken"))
