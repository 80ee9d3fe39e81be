"""Near-duplicate detection by MinHash with tensored banding.

A document is the set of its distinct word shingles.  Instead of hashing every band
table on its own, two small collections of band keys are made, and each pair of a key
from the first and a key from the second is one table: ``KEYS`` squared tables for
twice ``KEYS`` keys, so the minhash work is about the square root.  Documents that share
a table entry are candidates, and each link is confirmed on the full shingle sets.

Documents with equal sets form a class, and only one of each class is compared.  In a
table entry every class is first compared with one pivot; only classes that are then
still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import look_up, read_table, stored
from tickfeatures.llm.words import BASE, ascii_lower, mix, text_blocks, word_hashes
from tickfeatures.session import ship_package

# Band keys in each of the two collections, and minhashes in each key.  Two documents
# of similarity 0.8 share a table entry with probability 0.996, of 0.9 with 0.99999.
KEYS = 12
ROWS = 4
# Classes on each side of a comparison block.
BLOCK = 256
SEPARATE = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = np.random.default_rng(3).integers(0, 1 << 62, 2 * KEYS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = np.random.default_rng(4).integers(0, 1 << 63, 2 * KEYS * ROWS, dtype=np.uint64)


def shingle_sets(block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text of the block, one after the other,
    and their offsets.  A text of fewer words than ``size`` is one shingle."""
    data = ascii_lower(block.data)
    starts, ends, first = block.words()
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(block)), n_shingles)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + first[:-1][text]
    length = np.minimum(counts[text], size)
    value = np.zeros(len(text), np.uint64)
    for k in range(size):
        step = np.where(k < length, hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else 0, 0)
        value = mix(value * SEPARATE + step.astype(np.uint64) + BASE)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            values, offsets = shingle_sets(block, size)
            n = np.diff(offsets)
            full = np.flatnonzero(n)
            keys = np.zeros((len(block), 2 * KEYS), np.uint64)
            digests = np.zeros((len(block), 2), np.uint64)
            if len(full):
                at = offsets[:-1][full]
                for k in range(2 * KEYS * ROWS):
                    least = np.minimum.reduceat((values ^ _MASKS[k]) * _FACTORS[k], at)
                    keys[full, k // ROWS] = mix(keys[full, k // ROWS] * SEPARATE + least + BASE)
                digests[full, 0] = np.add.reduceat(mix(values), at)
                digests[full, 1] = np.add.reduceat(mix(values ^ SEPARATE), at)
            flat = pa.array(keys.view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, len(block)), pa.array(n.astype(np.int64)),
                pa.array(digests[:, 0].view(np.int64)), pa.array(digests[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, 2 * KEYS, dtype=np.int32)), flat),
            ], ["doc", "n_shingles", "set_a", "set_b", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            values, offsets = shingle_sets(block, size)
            rows = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(rows, pa.binary())], ["class", "shingles"])


def _linked(group: pa.Table, percent: int) -> pa.Table:
    """The links between the left and the right classes of one comparison block."""
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
    side, ids = group.column("is_left").to_numpy(), group.column("class").to_numpy()
    component, main = group.column("component").to_numpy(), group.column("is_main").to_numpy()
    right = np.flatnonzero(~side)
    out = []
    if len(right):
        sizes = np.array([len(sets[i]) for i in right])
        values, owner = np.concatenate([sets[i] for i in right]), np.repeat(np.arange(len(right)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        for i in np.flatnonzero(side):
            low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            n = high - low
            at = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(right))
            near = 100 * common >= percent * (len(sets[i]) + sizes - common)
            near &= (component[right] != component[i]) & (main[right] | (ids[right] > ids[i]))
            out += [(ids[i], ids[j]) for j in right[near]]
    a, b = zip(*out) if out else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each group of candidates.

    ``placed`` has ``pivot`` (the group), ``class``, ``component`` and ``is_main``.  The
    classes outside a group's main component are compared with all others, in blocks of
    about ``BLOCK`` by ``BLOCK`` classes, which are spread over tasks.
    """
    sizes = stored(placed.groupBy("pivot").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_main")).alias("n_left")).where("n_left > 0"), "groups")
    sized = look_up(placed, sizes, ["pivot"], "n", "class", "inner").select(
        "pivot", "class", "component", "is_main",
        F.ceil(F.col("n") / BLOCK).alias("columns"), F.ceil(F.col("n_left") / BLOCK).alias("rows"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("class"), F.col(n))
    kept = ["pivot", "class", "component", "is_main"]
    left = sized.where("not is_main").select(*kept, F.lit(True).alias("is_left"), own("rows").alias("i"), every("columns").alias("j"))
    right = sized.select(*kept, F.lit(False).alias("is_left"), every("rows").alias("i"), own("columns").alias("j"))
    blocks = left.unionAll(right).join(sets, "class")

    def compare(block: pa.Table) -> pa.Table:
        return _linked(block, percent)

    return blocks.groupBy("pivot", "i", "j").applyInArrow(compare, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node that ``edges`` (a, b) connect it with.

    Labels spread along the edges and then jump to the label's own label, so the number
    of rounds grows with the logarithm of a component's width.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("label"), F.count(F.lit(1)).alias("n")), "labels")
    while True:
        spread = look_up(both.withColumnRenamed("a", "node"), labels, ["node"], "n", "b").groupBy(
            F.col("b").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(spread, "node").select("node", "n", F.least("label", "near").alias("via"))
        weights = nearer.groupBy("via").agg(F.count(F.lit(1)).alias("w"))
        targets = stored(weights.join(labels.select(F.col("node").alias("via"), F.col("label").alias("far")), "via"), "jumps")
        new = stored(look_up(nearer, targets, ["via"], "w", "node").select(
            "node", "n", F.least("via", "far").alias("label")), "labels")
        changed = new.join(labels.select("node", F.col("label").alias("old")), "node").where("label <> old")
        if changed.isEmpty():
            return new.select("node", "label")
        labels = new


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the least id
    reachable over links) and ``kept`` (whether that is the row's own id).

    Texts are compared with A to Z in lower case; words are separated by ASCII white
    space.  Two documents are linked when their shingle sets have a similarity of at
    least ``percent``.  A null or empty text has no shingles and no links.  Ids are
    integers; rows that repeat an id are linked as one document, and a null id is its own
    component.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(partial(_signatures, size=shingle_words),
                                     "doc long, n_shingles long, set_a long, set_b long, keys array<long>"), "signatures")
    classes = stored(signed.where("n_shingles > 0 and doc is not null").groupBy("set_a", "set_b").agg(
        F.min("doc").alias("class"), F.count(F.lit(1)).alias("n_copies"),
        F.min_by("keys", "doc").alias("keys")), "classes")

    # Entries of the two collections that more than one class has.
    entries = classes.select("class", F.posexplode("keys").alias("slot", "key"))
    shared = stored(entries.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    own = look_up(entries, shared, ["slot", "key"], "n", "class", "inner").groupBy("class").agg(
        F.collect_list(F.when(F.col("slot") < KEYS, F.struct("slot", "key"))).alias("first"),
        F.collect_list(F.when(F.col("slot") >= KEYS, F.struct("slot", "key"))).alias("second"))
    tables = own.select("class", "second", F.explode("first").alias("x")).select(
        "class", "x", F.explode("second").alias("y")).select("class", F.xxhash64("x", "y").alias("entry"))
    tables = stored(tables, "tables")
    # The pivot is the same class in as many tables as possible, in an order unlike that of ids.
    pivots = tables.groupBy("entry").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("class"), "class"))["class"].alias("pivot")).where("n > 1")
    groups = stored(look_up(tables, stored(pivots, "pivots"), ["entry"], "n", "class", "inner").select(
        "pivot", "class").distinct(), "members")
    candidates = stored(groups.groupBy(F.col("class").alias("doc")).agg(F.count(F.lit(1)).alias("n")), "candidates")
    found = look_up(texts, candidates, ["doc"], "n", "doc", "inner").select("doc", "text").dropDuplicates(["doc"])
    sets = stored(found.mapInArrow(
        partial(_sets, size=shingle_words), "class long, shingles binary"), "sets")

    # First every class with its group's pivot, then what is still apart in a group.
    star = groups.select("*", F.col("class").alias("component"), (F.col("class") != F.col("pivot")).alias("is_main"))
    links = stored(_links(star, sets, percent), "links")
    labels = components(links).select(F.col("node").alias("class"), "label", F.lit(1).alias("w"))
    placed = stored(look_up(groups, labels, ["class"], "w", "pivot").select(
        "pivot", "class", F.coalesce("label", "class").alias("component")), "placed")
    main = placed.groupBy("pivot", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("pivot").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"), F.sum("n").alias("n"))
    apart = look_up(placed, stored(main, "mains"), ["pivot"], "n", "class").select(
        "pivot", "class", "component", (F.col("component") == F.col("main")).alias("is_main"))
    links = links.unionAll(stored(_links(apart, sets, percent), "links"))

    labels = components(links).withColumnRenamed("node", "class")
    named = classes.join(labels, "class", "left").select(
        "set_a", "set_b", "n_copies", F.coalesce("label", "class").alias("component_id"))
    found = look_up(signed.select("doc", "n_shingles", "set_a", "set_b"), stored(named, "named"),
                    ["set_a", "set_b"], "n_copies", "doc")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc")).otherwise(F.col("doc"))
    return found.select(F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.col("doc").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of least id.
    Rows without an id stay, and so do repeated rows of a document that stays."""
    groups = near_duplicate_groups(docs, shingle_words, percent, id_col, text_col)
    dropped = groups.where("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates by two-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2)
