"""Removal of long passages that repeat an earlier document.

A window of ``WINDOW`` words is removed where its words also stand in a document of
smaller id.  So as not to shuffle every window, each document is cut into runs: windows
in a row that have the same anchor, the least hash of any ``ANCHOR`` words inside.  Equal
windows have equal anchors.  A run that an earlier document has in full is removed at
once.  The other runs are dealt into shards by their anchor, each distinct run once; a
shard holds its runs in an FM-index and looks up their windows there.  An anchor with too
many runs for one shard has its windows dealt out one by one, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import look_up, read_table, stored
from tickfeatures.llm.fm_index import PassageIndex
from tickfeatures.llm.words import Block, SpanHashes, text_blocks, word_hashes
from tickfeatures.session import ship_package

WINDOW = 50
ANCHOR = 8
# Runs that a shard holds on average, and at most for one anchor.
SHARD_RUNS = 2048
ANCHOR_RUNS = 512


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _runs(block: Block) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor and content hash of each run."""
    starts, ends, first = block.words()
    counts = np.diff(first)
    if len(starts) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = SpanHashes(word_hashes(block.data, starts, ends))
    at = np.arange(len(starts) - ANCHOR + 1)
    anchors = _sliding_minimum(sums.hashes(at, at + ANCHOR), WINDOW - ANCHOR + 1)
    text = np.repeat(np.arange(len(block)), counts)
    valid = text[:len(anchors)] == text[WINDOW - 1:]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1]) | (text[1:len(anchors)] != text[:len(anchors) - 1])
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(np.cumsum(valid)[begin] - 1, valid.sum()))
    return (text[begin], begin - first[:-1][text[begin]], windows, anchors[begin].view(np.int64),
            sums.hashes(begin, begin + windows + WINDOW - 1).view(np.int64))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            text, at, n, anchor, run = _runs(block)
            rows = pa.array(text + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(rows), batch.column("text_hash").take(rows), pa.array(at.astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(run)],
                ["doc", "text_hash", "at", "n", "anchor", "run"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of every run that has a shard, and the single windows of the others."""
    names = ["run", "doc", "shard", "words", "offset", "window"]
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            starts, ends, first = block.words()
            runs = batch.column("runs").slice(block.first, len(block))
            flat = runs.flatten()
            n = flat.field("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(block)), runs.value_lengths().to_numpy())
            begin = first[:-1][row] + flat.field("at").to_numpy()
            docs = batch.column("doc").take(pa.array(row + block.first))
            has_shard = flat.field("shard").is_valid().to_numpy(zero_copy_only=False)

            which = np.flatnonzero(has_shard)
            raw, last = block.data.tobytes(), begin[which] + n[which] + WINDOW - 2
            words = [raw[i:j] for i, j in zip(starts[begin[which]].tolist(), ends[last].tolist())]
            yield pa.RecordBatch.from_arrays(
                [flat.field("run").take(pa.array(which)), docs.take(pa.array(which)), flat.field("shard").take(pa.array(which)),
                 pa.array(words, pa.binary()), pa.nulls(len(which), pa.int32()), pa.nulls(len(which), pa.int64())], names)

            alone = np.flatnonzero(~has_shard)
            if not len(alone):
                continue
            sums = SpanHashes(word_hashes(block.data, starts, ends))
            which = np.repeat(alone, n[alone])
            offset = np.arange(len(which)) - np.repeat(np.cumsum(n[alone]) - n[alone], n[alone])
            at = begin[which] + offset
            yield pa.RecordBatch.from_arrays(
                [flat.field("run").take(pa.array(which)), docs.take(pa.array(which)), pa.nulls(len(which), pa.int64()),
                 pa.nulls(len(which), pa.binary()), pa.array(offset.astype(np.int32)),
                 pa.array(sums.hashes(at, at + WINDOW).view(np.int64))], names)


def _search_shard(runs: pa.Table) -> pa.Table:
    """Run and offset of every window of a shard that an earlier document also has."""
    runs = runs.combine_chunks()
    (block,) = text_blocks(runs.column("words"), block_bytes=1 << 40)
    starts, ends, first = block.words()
    _, codes = np.unique(word_hashes(block.data, starts, ends), return_inverse=True)
    codes = np.insert(codes + 1, first[1:], 0)
    begins, lengths = first[:-1] + np.arange(len(block)), np.diff(first)
    row = np.repeat(np.arange(len(block)), lengths + 1)
    owners = runs.column("doc").to_numpy()[row]
    earliest = PassageIndex(codes, owners, WINDOW).first_owners(codes, begins, lengths)
    is_window = np.arange(len(codes)) <= (begins + lengths - WINDOW)[row]
    at = np.flatnonzero(is_window & (earliest < owners))
    return pa.table({"run": runs.column("run").take(pa.array(row[at])), "offset": pa.array((at - begins[row[at]]).astype(np.int32))})


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            starts, ends, first = block.words()
            spans = batch.column("spans").slice(block.first, len(block))
            row = np.repeat(np.arange(len(block)), spans.value_lengths().fill_null(0).to_numpy())
            flat = spans.flatten()
            begin = first[:-1][row] + flat.field("at").to_numpy()
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + flat.field("size").to_numpy(), -1)
            removed = np.cumsum(cover)[:-1] > 0
            dropped = np.concatenate([[0], np.cumsum(removed)])
            raw, texts = block.data.tobytes(), []
            for a, b in zip(first[:-1], first[1:]):
                kept = np.flatnonzero(~removed[a:b]) + a
                texts.append(b" ".join([raw[i:j] for i, j in zip(starts[kept].tolist(), ends[kept].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(block.first, len(block)), pa.array(np.diff(first).astype(np.int64)),
                 pa.array((dropped[first[1:]] - dropped[first[:-1]]).astype(np.int64)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``text`` (the words that stay, joined by
    one space) for every row.

    Words are separated by ASCII white space and compared unchanged.  Windows are judged
    on the input, not on what is left.  A null text has no words.  Ids are integers; rows
    that share an id do not remove each other's words, and a row without id keeps all.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
    runs = stored(texts.where("doc is not null").mapInArrow(
        _cut, "doc long, text_hash long, at int, n int, anchor long, run long"), "runs")
    distinct = stored(runs.groupBy("run").agg(
        F.min(F.struct("doc", "text_hash", "at", "n")).alias("first"), F.first("anchor").alias("anchor"),
        F.count(F.lit(1)).alias("copies")), "distinct-runs")
    contested = stored(distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n_runs"), F.max("first.n").alias("longest")).where("n_runs > 1"), "anchors")
    n_shards = 1 + (contested.agg(F.sum("n_runs")).first()[0] or 0) // SHARD_RUNS
    fits = (F.col("n_runs") <= ANCHOR_RUNS) & (F.col("longest") <= WINDOW)
    shard = F.when(fits, F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
    compared = look_up(distinct, contested, ["anchor"], "n_runs", "run", "inner").groupBy(
        F.col("first.doc").alias("doc"), F.col("first.text_hash").alias("text_hash")).agg(
        F.collect_list(F.struct("run", "first.at", "first.n", shard.alias("shard"))).alias("runs"), F.count(F.lit(1)).alias("n_runs"))
    found = look_up(texts, stored(compared, "compared-runs"), ["doc", "text_hash"], "n_runs", "doc", "inner", max_broadcast=0)
    passages = stored(found.select("doc", "text", "runs").mapInArrow(
        _cut_out, "run long, doc long, shard long, words binary, offset int, window long"), "passages")
    searched = passages.where("shard is not null").select("shard", "run", "doc", "words").groupBy("shard").applyInArrow(
        _search_shard, "run long, offset int")
    windows = passages.where("shard is null").select("run", "offset", "window", "doc")
    earliest = windows.groupBy("window").agg(
        F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"), F.count(F.lit(1)).alias("copies"))
    earliest = stored(earliest.where("first_doc < last_doc").drop("last_doc"), "shared-windows")
    dealt = look_up(windows, earliest, ["window"], "copies", "run", "inner").where("first_doc < doc")
    repeated = searched.union(dealt.select("run", "offset")).groupBy("run").agg(F.collect_set("offset").alias("offsets"))

    known = distinct.where("copies > 1").select("run", "copies", F.col("first.doc").alias("first_doc")).join(
        repeated, "run", "full").select("run", F.coalesce("copies", F.lit(1)).alias("copies"), "first_doc", "offsets")
    placed = look_up(runs, stored(known, "repeated-runs"), ["run"], "copies", "doc", "inner", max_broadcast=0)
    whole = F.array(F.struct("at", (F.col("n") + WINDOW - 1).alias("size")))
    parts = F.transform("offsets", lambda i: F.struct((F.col("at") + i).alias("at"), F.lit(WINDOW).alias("size")))
    spans = placed.select("doc", "text_hash", F.when(F.col("first_doc") < F.col("doc"), whole).otherwise(parts).alias("spans"))
    spans = stored(spans.where("spans is not null").groupBy("doc", "text_hash").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.count(F.lit(1)).alias("n_spans")), "spans")
    return look_up(texts, spans, ["doc", "text_hash"], "n_spans", "doc", max_broadcast=0).select("doc", "text", "spans").mapInArrow(
        _keep, "doc long, n_words long, n_removed long, text string").withColumnRenamed("doc", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the digest of the words that stay."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
