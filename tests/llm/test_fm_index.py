"""The passage index against a plain dictionary of windows."""

import numpy as np
import pytest

from tickfeatures.llm.fm_index import PassageIndex


@pytest.mark.parametrize("width, n_words", [(3, 2), (5, 3), (8, 40), (50, 2)])
def test_first_owner_of_every_window(width, n_words):
    rng = np.random.default_rng(width)
    passages = [rng.integers(1, n_words + 1, rng.integers(width, 2 * width)) for _ in range(60)]
    passages += [passages[7][1:], np.ones(3 * width, np.int64), passages[3]]
    passages = [p for p in passages if len(p) >= width]
    owners = rng.integers(0, 40, len(passages))
    first = {}
    for passage, owner in zip(passages, owners):
        for k in range(len(passage) - width + 1):
            window = tuple(passage[k:k + width])
            first[window] = min(owner, first.get(window, owner))
    lengths = np.array([len(p) for p in passages])
    codes = np.concatenate([np.append(p, 0) for p in passages])
    starts = np.cumsum(lengths + 1) - lengths - 1
    found = PassageIndex(codes, np.repeat(owners, lengths + 1), width).first_owners(codes, starts, lengths)
    want = [[first.get(tuple(p[k:k + width]), -1) for k in range(len(p))] + [-1] for p in passages]
    assert found.tolist() == [x for row in want for x in row]
