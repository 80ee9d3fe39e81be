"""Spelling variants against a plain version that compares every two words."""

import random
from collections import Counter

from tickfeatures.llm.spelling import group_spellings, letter_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = len(a) == len(b)
    return a != b and any(a[:i] + (b[i] if same else "") + a[i + same:] == b if same else b[:i] + b[i + 1:] == a
                          for i in range(len(b)))


def plain(words):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_same_as_comparing_every_two_words(spark):
    rng = random.Random(5)
    made_up = ["".join(rng.choices("abcdéÿ", k=rng.randint(4, 9))) for _ in range(60)]
    variants = made_up + [w[:i] + rng.choice(["", "a", "zé"[:1], w[i] + "b"]) + w[i + 1:]
                          for w in made_up * 6 for i in [rng.randrange(len(w))]]
    # Made up for the test: a chain of forms, a run of one letter, and a very long word.
    odd = {"chain": 3, "chainz": 6, "chainzy": 12, "chainzys": 24, "aaaaa": 3, "aaaaaa": 3, "x" * 300_000: 3, "x" * 299_999: 6}
    words = [w for w in variants for _ in range(rng.choice([1, 3, 3, 7, 15, 40]))] + [w for w, n in odd.items() for _ in range(n)] + [None]
    found = group_spellings(spark.createDataFrame([(w,) for w in words], "word string").repartition(4)).collect()
    want = plain([w for w in words if w is None or len(w) < 1000])
    assert {tuple(r) for r in found if len(r.word) < 1000} == want and len(found) == len(want) + 2
    assert sum(r[4] > 1 for r in want) > 50
    assert {(len(r.word), len(r.root), r.n_near) for r in found if len(r.word) > 1000} == {(300_000, 299_999, 1), (299_999, 299_999, 1)}


def test_letter_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Été's ÀB_c1 D"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in letter_runs(docs).collect()) == [
        (0, "x"), (1, "c"), (1, "d"), (1, "s"), (1, "Àb"), (1, "Été")]
    assert group_spellings(letter_runs(docs.limit(0))).isEmpty()
