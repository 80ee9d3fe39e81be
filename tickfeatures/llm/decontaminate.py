"""Benchmark decontamination: finds passages of test items in training documents.

A passage is ``WINDOW`` consecutive words of an item, or a whole item that is shorter.
The scan hashes short word runs at every few positions of a document, so that each
passage would hold one of them, and looks them up in the broadcast hash set of the
benchmark.  Documents with a hit have all their windows compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import ascii_lower, look_up, other_columns, quoted, read_table, row_keys, stored
from tickfeatures.operators.dimensions import bounded_broadcast

WINDOW = 10
# Every WINDOW words hold a run of PROBE words that starts at a multiple of STEP.
STEP = 5
PROBE = WINDOW - STEP + 1
# ASCII characters that separate words; with letters of either case as word characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _starts(list_: Column, length: Column | int, step: int = 1) -> Column:
    """Start positions of runs of ``length`` words, from 0; none in a shorter list."""
    last = F.size(list_) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def _probes(list_: Column, length: int, step: int = 1) -> Column:
    return F.transform(_starts(list_, length, step), lambda at: F.xxhash64(F.slice(list_, at + 1, length)))


def _spans(list_: Column, length: int) -> Column:
    return F.transform(_starts(list_, length), lambda at: F.struct(
        at.alias("at"), F.array_join(F.slice(list_, at + 1, length), " ").alias("window")))


def item_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``window`` (its words, joined by spaces), ``length`` and ``items`` that hold it."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             words(ascii_lower(F.col(text_col))).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    each = items.select("item", "length", "words", F.explode(_starts(F.col("words"), F.col("length"))).alias("at"))
    window = F.slice("words", F.col("at") + 1, F.col("length"))
    return each.groupBy(F.array_join(window, " ").alias("window"), "length").agg(
        F.collect_set("item").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """For each document with a passage of the benchmark: its row keys, ``hits`` (places
    of the words inside passages, counted from 0) and ``items`` (ids, sorted as strings)."""
    windows = stored(item_windows(benchmark), "item-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most WINDOW values
    # Full lower-casing is quicker than that of A to Z alone, and misses no hit of it.
    item_words = F.split(F.lower("window"), " ")
    runs = [F.when(F.col("length") == WINDOW, _probes(item_words, PROBE)).otherwise(
        F.array(F.xxhash64(item_words)))]
    known = bounded_broadcast(windows.select(F.explode(F.concat(*runs)).alias("probe")).distinct(), MAX_WINDOWS)

    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(*[c.alias(n) for n, c in row_keys(id_col, text).items()], text.alias("_text"))
    scanned = keyed.select("_id_hash", "_text_hash", words(F.lower("_text")).alias("words"))
    probes = F.concat(*[_probes(F.col("words"), PROBE, STEP) if n == WINDOW else _probes(F.col("words"), n)
                        for n in lengths] or [F.array().cast("array<bigint>")])
    suspects = (scanned.select("_id_hash", "_text_hash", F.explode(probes).alias("probe"))
                .join(known, "probe", "left_semi").groupBy("_id_hash", "_text_hash")
                .agg(F.count(F.lit(1)).alias("n_probes")))
    suspects = stored(suspects, "suspects")

    suspect_docs = look_up(keyed, suspects, ["_id_hash", "_text_hash"], "n_probes", "_id_hash", "inner")
    split = suspect_docs.select("_id_hash", "_text_hash", words(ascii_lower(F.col("_text"))).alias("words"))
    spans = F.concat(*[_spans(F.col("words"), n) for n in lengths]
                     or [F.array().cast("array<struct<at:int,window:string>>")])
    found = split.select("_id_hash", "_text_hash", F.explode(spans).alias("span")).select(
        "_id_hash", "_text_hash", "span.*").join(bounded_broadcast(windows, MAX_WINDOWS), "window")
    return found.groupBy("_id_hash", "_text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _marked(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str,
            columns: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as ``row``, all of it or the given columns, with its ``hits`` and ``items``."""
    text = F.coalesce(text_col, F.lit(""))
    found = stored(find_passages(docs, benchmark, id_col, text_col).withColumn("_n", F.lit(1)), "passages")
    carried = other_columns(docs) if columns is None else [F.col(quoted(c)) for c in columns]
    keyed = docs.select(F.struct(*carried).alias("row"),
                        *[c.alias(n) for n, c in row_keys(id_col, text).items()])
    joined = look_up(keyed, found, ["_id_hash", "_text_hash"], "_n", "_id_hash", width=F.size("hits") + F.size("items"))
    return joined.select("row", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``docs`` with ``hits`` and ``items`` as ``find_passages`` gives them, else empty lists.

    A null text has no words; an item without words, and an empty benchmark, hit nothing.
    Repeated rows get the same result each.  Columns already named ``hits`` or ``items``,
    in capitals or not, are replaced.  ``columns``, if given, are the ones to return: without
    the texts, finding each document's result moves little.
    """
    kept = docs.columns if columns is None else columns
    others = [F.col("row")[c].alias(c) for c in kept if c.lower() not in ("hits", "items")]
    return _marked(docs, benchmark, id_col, text_col, columns).select(*others, "hits", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    return _marked(docs, benchmark, id_col, text_col).where(F.size("hits") == 0).select("row.*")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the items they come from."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    marked = mark_contaminated(docs, read_table(spark, data_dir, "benchmark"), columns=["doc_id", "n_words"])
    return marked.select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
