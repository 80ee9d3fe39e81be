"""Plain single-machine versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

SPACE = " \t\n\x0b\f\r"
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lower(text: str | None) -> str:
    return (text or "").encode().translate(_LOWER).decode()


def duplicates(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[lower(text)].append(i)
    return {i: (max(groups[lower(t)]), len(groups[lower(t)])) for i, t in docs}


def without_common_lines(docs, min_docs):
    def key(line):
        return lower(line).strip(SPACE)

    counts = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")})
    return {i: "\n".join(x for x in (t or "").split("\n") if not key(x) or counts[key(x)] < min_docs) for i, t in docs}


def passages(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = LETTER_WORD.findall(lower(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(str(item))
    out = {}
    for i, text in docs:
        words, hits, found = LETTER_WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hits |= set(range(k, k + n))
                    found |= windows[tuple(words[k:k + n])]
        out[i] = (sorted(hits), sorted(found))
    return out


def without_repeats(docs):
    first = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = SPACED_WORD.findall(text or "")
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    out = {}
    for i, text in docs:
        words, gone = SPACED_WORD.findall(text or ""), set()
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        out[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


def components(docs, size):
    sets = {}
    for i, text in docs:
        words = SPACED_WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label
