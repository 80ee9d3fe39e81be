"""The corpus operators against plain versions, on small made-up documents."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tickfeatures.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    quality,
    sentencepiece,
    sharding,
    substring_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, shard string, n_lines string, hits string"
ITEMS = [(1, "The QUICK brown fox jumps over the lazy dog near a river bank."), (2, "Élan vital"), (3, "..."), (4, None)]


def made_up_documents():
    """Invented texts with copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "É"]
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(40)]
    texts += [t.upper() if i % 2 else t for i, t in enumerate(texts[:12])]
    texts += [f"{t} extra" for t in texts[12:20]]
    texts += [f"{' '.join(rng.choices(vocabulary, k=9))} {passage}\t{' '.join(rng.choices(vocabulary, k=5))}" for _ in range(12)]
    texts += [f"Home | About \nown line {i}\n\n  home | about\n" for i in range(12)]
    texts += ["see the quick, brown fox jumps over the lazy dog near it", "élan vital Élan VITAL", "", None, " \n", "É", "é"]
    texts += [" ".join(vocabulary * 40)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", "b", "c") for i, t in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_exact_duplicates(docs, rows):
    found = exact_dedup.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == brute_force.duplicates(rows)
    assert exact_dedup.keep_one(docs.union(docs)).count() == len({brute_force.lower(t) for _, t in rows})


def test_common_lines(docs, rows):
    found = line_dedup.drop_common_lines(docs, min_docs=10).collect()
    assert {r.doc_id: r.text for r in found} == brute_force.without_common_lines(rows, 10)


def test_common_lines_of_later_tables(spark):
    """Lines known to be common are not counted again, and rare ones add up over tables."""
    runs = line_dedup.LineRuns(min_docs=4)
    lines = {"often": 30, "rare": 2, "once": 1}
    first = spark.createDataFrame([(i, "\n".join(k for k, n in lines.items() if i < n)) for i in range(30)], "doc_id long, text string")
    kept = line_dedup.drop_common_lines(first, runs=runs).collect()
    assert {r.doc_id: r.text for r in kept if r.text} == {0: "rare\nonce", 1: "rare"}
    second = spark.createDataFrame([(i, "rare\nOFTEN\nonce") for i in range(40, 42)], "doc_id long, text string")
    kept = line_dedup.drop_common_lines(second, runs=runs).collect()
    assert {r.doc_id: r.text for r in kept} == {40: "once", 41: "once"}
    counted = {r.n_docs for r in runs.common().collect()}
    assert 4 in counted and all(n < 32 for n in counted)


def test_many_copies_leave_one_text_and_no_fragment(spark):
    lines = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(4)]
    copies = [(i, "\n".join([*lines, f"own{i} line"])) for i in range(3, 15)]
    # Made up for the test: one more document shares a line, and has lines of its own.
    other = [" ".join(f"other{i}x{k}" for k in range(30)) for i in range(3)]
    docs = spark.createDataFrame([*copies, (20, "\n".join([lines[0], *other]))], "doc_id long, text string")
    shorter = corpus_pipeline.drop_common_lines(spark, docs, "")
    kept = corpus_pipeline.drop_near_duplicates(spark, shorter, "").collect()
    assert {r.doc_id: r.text for r in kept} == {3: copies[0][1], 20: "\n".join(other)} and len(kept) == 2


def test_language_stage(spark):
    rows = [(1, "the cat is in the house", "en"), (2, "123 !", None), (3, "the cat was in the house", None), (4, None, "en")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, `a.b` string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (3, "en")]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == 4


def test_a_language_with_a_short_sample_takes_no_other_texts(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: languages with a few letters or none.
    odd = spark.createDataFrame([(-1, "hello there", "xx"), (-2, "123", "yy")], docs.schema)
    samples = language_id.labelled_samples(docs.where(~language_id.in_fold(4, 2)).union(odd))
    assert [lang for lang, _ in samples if lang in ("xx", "yy")] == ["xx"]
    held = docs.where(language_id.in_fold(4, 2) & F.col("lang").isNotNull())
    found = language_id.identify_languages(held, samples).join(held, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_clashing_column_names(spark, items):
    names = ["a.b", "_id_hash", "HITS", "N_LINES", "SHARD", "_text", "row"]
    docs = spark.createDataFrame([(1, "see the quick brown fox jumps over the lazy dog near it", *names), (2, "a\nb", *names)],
                                 ", ".join(["doc_id long, text string", *[f"`{n}` string" for n in names]]))

    def columns(*made):
        return ["doc_id", "text", *[n for n in names if n.lower() not in made], *made]

    assert decontaminate.mark_contaminated(docs, items).columns == columns("hits", "items")
    assert line_dedup.drop_common_lines(docs).columns == columns("n_lines", "n_dropped")
    assert sharding.assign_shards(docs, [1.0]).columns == columns("shard", "slot")
    kept = decontaminate.remove_contaminated(docs, items).collect()
    assert [tuple(r) for r in kept] == [(2, "a\nb", *names)]
    assert line_dedup.drop_common_lines(docs).select("`a.b`", "HITS").distinct().collect() == [("a.b", "HITS")]


def test_benchmark_passages(docs, rows, items):
    found = decontaminate.mark_contaminated(docs, items).collect()
    got = {r.doc_id: (sorted(r.hits), r["items"]) for r in found}
    want = brute_force.passages(rows, ITEMS)
    assert got == want and sum(bool(h) for h, _ in want.values()) == 2
    assert decontaminate.mark_contaminated(docs, items.limit(0)).where(F.size("hits") > 0).isEmpty()


def test_texts_stay_where_they_are_when_passages_are_looked_up(spark, docs, items, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    moved, look_up = [], decontaminate.look_up

    def shuffled(rows, *args, **kwargs):
        moved.append(rows)
        return look_up(rows, *args, **kwargs, max_broadcast=0)

    expected = sorted(decontaminate.benchmark_passages(spark, str(tmp_path)).collect())
    monkeypatch.setattr(decontaminate, "look_up", shuffled)
    assert sorted(decontaminate.benchmark_passages(spark, str(tmp_path)).collect()) == expected
    assert moved[-1].schema["row"].dataType.names == ["doc_id", "n_words"]


@pytest.mark.parametrize("anchor_runs", [0, 4, 512])
def test_repeated_passages(docs, rows, anchor_runs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "ANCHOR_RUNS", anchor_runs)
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: r.text for r in found} == brute_force.without_repeats(rows)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, rows, size):
    found = near_dedup.near_duplicate_groups(docs, shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force.components(rows, size)


def test_pieces_give_the_text_back(docs, rows):
    model = sentencepiece.default_model()
    both = sentencepiece.decode(sentencepiece.encode(docs, model), model).collect()
    assert {r.doc_id: r.decoded for r in both} == dict(rows)
    again = {r.doc_id: r.pieces for r in sentencepiece.encode(docs.repartition(3), model).collect()}
    assert {r.doc_id: r.pieces for r in both} == again


def test_pieces_of_a_long_text_without_spaces(spark):
    # Made up for the test: characters of one to four bytes, so that cuts fall inside some of them.
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdeé中😀", k=n)) for n in (300, 1_030, 400_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = sentencepiece.default_model()
    both = sentencepiece.decode(sentencepiece.encode(docs, model), model).collect()
    assert {r.doc_id: r.decoded for r in both} == dict(enumerate(texts))


def test_shards(docs):
    placed = sharding.assign_shards(docs.union(docs), [1.0, 2.0, 1.0]).toPandas()
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    keys = docs.sparkSession.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 1.0]).alias("old"),
        sharding.rendezvous_shard(F.col("id"), [1.0, 2.0, 1.0, 1.0]).alias("new"))
    assert keys.where("old <> new and new <> 3").isEmpty()
    assert keys.where("old = 1").count() == pytest.approx(10_000, rel=0.05)


def test_empty_tables(docs, items):
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(none).isEmpty()
    assert line_dedup.drop_common_lines(none).isEmpty()
    assert decontaminate.mark_contaminated(none, items).isEmpty()
    assert substring_dedup.remove_repeats(none).isEmpty()
    assert near_dedup.near_duplicate_groups(none).isEmpty()
    assert sharding.assign_shards(none, [1.0]).isEmpty()
    assert language_id.labelled_samples(none) == ()
    unknown = language_id.identify_languages(docs, ())
    assert unknown.where("lang_pred <> 'und'").isEmpty()


def test_classifiers_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    tables = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")}
    langs = language_id.document_languages(spark, data_dir).where("held_out").join(tables["documents"], "doc_id")
    assert langs.where("lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    for job, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)):
        held = job(spark, data_dir).where("held_out").join(tables["labels"], "doc_id").where(f"{label} is not null")
        assert held.select(F.avg((F.col(label) == F.col("predicted")).cast("int"))).first()[0] > least
