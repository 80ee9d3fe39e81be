"""The mix of sources against the queue that its virtual times describe."""

import math

import pytest

from tickfeatures.llm import mixing
from tickfeatures.llm.mixing import mix_sources, source_targets, training_order

SCHEMA = "doc_id long, source string, size long, FINISH string, `a.b` string"


def made_up_documents():
    """Invented sizes: one large source, some small ones, a null one, and odd rows."""
    rows = [(i, "big", 1 + i * 7 % 50, "", "") for i in range(600)]
    rows += [(1000 + i, f"s{i % 5}", 1 + i % 30, "", "") for i in range(300)]
    rows += [(2000 + i, None, 10, "", "") for i in range(50)]
    return rows + [(3000, "empty", 0, "", ""), (3001, "big", None, "", ""), rows[0], rows[0], (None, "s1", 5, "", "")]


def plain_targets(sizes, weights, budget):
    """Shares the budget by weight again and again until no source is above twice its size."""
    full = {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = budget - sum(full.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = {s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        if not above:
            return full | shares
        full |= above


@pytest.mark.parametrize("part", [7, 20_000])
def test_the_queue_is_cut_where_the_budget_ends(spark, monkeypatch, part):
    monkeypatch.setattr(mixing, "ROWS_PER_PART", part)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs.repartition(5)).collect()
    assert len(mixed) == len(rows) and mixed[0].__fields__[:4] == ["doc_id", "source", "size", "a.b"]
    sizes = {}
    for _, source, size, *_ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()))
    for row in mixed:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(want[row.source])

    queue = sorted((r.finish + use * r.source_size / r.target, i) for i, r in enumerate(mixed) if r.finish for use in (0, 1))
    uses, taken = [0] * len(mixed), 0
    for _, i in queue:
        taken += mixed[i].size
        if taken > 1.5 * sum(sizes.values()):
            break
        uses[i] += 1
    assert sum(abs(r.uses - n) for r, n in zip(mixed, uses)) <= 1  # uses that end at the same time may change places
    for source, target in want.items():
        words = sum(r.uses * (r.size or 0) for r in mixed if r.source == source)
        assert abs(words - target) <= 60
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_training_order_holds_every_use(spark):
    mixed = mix_sources(spark.createDataFrame(made_up_documents(), SCHEMA))
    order = training_order(mixed).collect()
    assert len(order) == mixed.agg({"uses": "sum"}).first()[0]
    assert all(a.finish <= b.finish for a, b in zip(order, order[1:]))


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).isEmpty()
    empty = spark.createDataFrame([(1, "a", 0, "", ""), (2, None, None, "", "")], SCHEMA)
    assert [(r.uses, r.target) for r in mix_sources(empty).collect()] == [(0, 0.0)] * 2
    weights = spark.createDataFrame([("a", 1.0), ("b", None)], "source string, weight double")
    docs = spark.createDataFrame([(1, "a", 5, "", ""), (2, "b", 5, "", ""), (3, "c", 5, "", "")], SCHEMA)
    assert {r.source: r.uses for r in mix_sources(docs, weights).collect()} == {"a": 2, "b": 0, "c": 0}
    few = spark.createDataFrame([("x", 10, 1.0), ("y", 100, 1.0)], "source string, source_size long, weight double")
    assert all(math.isclose(r.target, {"x": 20, "y": 80}[r.source]) for r in source_targets(few, 100.0, 2).collect())
