"""Groups words with their spelling variants: words one edit apart.

Letters are hashed to a few symbols, so that the words one edit away from a word become few
enough to be listed: with the reduced alphabet there is one neighbour for each symbol and
place, not for each letter of the alphabet.  The listed neighbours are joined with the
reduced vocabulary, and the pairs found are verified on the words as written.

Only the letters near the edit are reduced: a word is cut into blocks of three letters, and
a key covers one block by its symbols and the rest by its letters.  A key is then shared by
no more words than one block has spellings, however large the vocabulary is.  As an edit
and its reverse give the same pair, the deletions and the replacements by a higher symbol
are listed, and each pair found counts for both words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfeatures.llm.common import ascii_lower, stored
from tickfeatures.llm.words import BASE_INVERSE, mix, powers
from tickfeatures.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
# A variant's usual form is at least this many times as frequent.
MIN_RATIO = 2
N_SYMBOLS = 4
BLOCK = 3
# Letters whose neighbours are listed at once.
LETTERS_AT_ONCE = 1 << 20

KEY_SCHEMA = "key long, id long"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` for every run of letters, with A to Z in lower case.  A null
    text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


class _Words:
    """Words one after the other, with running sums of their letters' and symbols' codes."""

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.at = np.arange(len(letters)) - self.starts[self.word]
        self.symbols = (mix(letters + np.uint64(1)) % np.uint64(N_SYMBOLS)).astype(np.int64)
        self.symbol_codes = mix(np.arange(1, N_SYMBOLS + 1, dtype=np.uint64) << np.uint64(40))
        self.scale = powers(int(self.lengths.max(initial=0)) + 1)
        place = self.scale[self.at]
        self.letter_sums, self.symbol_sums = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * place)])
                                              for codes in (mix(letters), self.symbol_codes[self.symbols]))

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """A key for each block of each word, and the word's number."""
        first = np.flatnonzero(self.at % BLOCK == 0)
        word = self.word[first]
        return self._key(word, self.at[first], self.lengths[word]), word

    def _span(self, sums: np.ndarray, word: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return sums[self.starts[word] + end] - sums[self.starts[word] + begin]

    def _reduced(self, word: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The code of whole words with the block that starts at ``block`` in symbols."""
        length = self.lengths[word]
        end = np.minimum(block + BLOCK, length)
        return (self._span(self.letter_sums, word, np.zeros_like(block), length)
                - self._span(self.letter_sums, word, block, end) + self._span(self.symbol_sums, word, block, end))

    @staticmethod
    def _named(code: np.ndarray, block: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mix(code + mix((length.astype(np.uint64) << np.uint64(32)) + block.astype(np.uint64))).view(np.int64)

    def _key(self, word: np.ndarray, block: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self._named(self._reduced(word, block), block, length)

    def neighbour_keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The keys of the words that an edit may lead to, and the edited word's number."""
        yield self.keys()
        word, at, length = self.word, self.at, self.lengths[self.word]
        block = at - at % BLOCK
        code = self._reduced(word, block)
        for symbol in range(1, N_SYMBOLS):
            up = np.flatnonzero(self.symbols < symbol)
            change = (self.symbol_codes[symbol] - self.symbol_codes[self.symbols[up]]) * self.scale[at[up]]
            yield self._named(code[up] + change, block[up], length[up]), word[up]
        # Without letter ``at``, all later letters move down by one place.
        some = length > 1
        word, at, length = word[some], at[some], length[some]
        gap = np.minimum(at, length - 2)
        block = gap - gap % BLOCK
        end = np.minimum(block + BLOCK, length - 1)
        span = self._span
        before = span(self.letter_sums, word, np.zeros_like(at), block) + span(self.symbol_sums, word, block, at)
        after = span(self.symbol_sums, word, at + 1, end + 1) + span(self.letter_sums, word, end + 1, length)
        yield self._named(before + after * BASE_INVERSE, block, length - 1), word


def _key_batches(batches: Iterator[pa.RecordBatch], neighbours: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, ids = batch["word"].to_pylist(), batch["id"].to_numpy()
        cuts = np.cumsum([len(w) for w in words]) // LETTERS_AT_ONCE
        for cut in np.unique(cuts):
            first, end = np.searchsorted(cuts, [cut, cut + 1])
            some = _Words(words[first:end])
            for keys, word in some.neighbour_keys() if neighbours else [some.keys()]:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[first:end][word])], ["key", "id"])


def is_one_edit(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = len(os.path.commonprefix((a, b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = zip(batch["word"].to_pylist(), batch["near"].to_pylist())
        yield batch.filter(pa.array([is_one_edit(*pair) for pair in words], pa.bool_()))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words of ``vocabulary`` (``id``,
    ``word``, ``n``) that differ by one inserted, deleted or replaced letter, both ways round."""
    ship_package(vocabulary.sparkSession)
    words = vocabulary.select("id", "word")
    known = words.mapInArrow(lambda b: _key_batches(b, False), KEY_SCHEMA).withColumnRenamed("id", "other")
    listed = words.mapInArrow(lambda b: _key_batches(b, True), KEY_SCHEMA)
    pairs = listed.join(known, "key").where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()

    first = vocabulary.select(F.col("id").alias("a"), "word", "n")
    second = vocabulary.select(F.col("id").alias("b"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pairs.join(first, "a").join(second, "b").select("word", "n", "near", "near_n").mapInArrow(
        _verified, "word string, n long, near string, near_n long")
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                      F.col("n").alias("near_n"))
    return found.select(F.explode(F.array(F.struct("*"), turned)).alias("way")).select("way.*")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that start with ``form``.  Each step joins
    the table with itself, which doubles the number of forms followed; as every form is at
    least twice as frequent as the word before, a few steps reach the end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left"), "spelling-roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots


def group_spellings(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row for each different ``word`` of at least ``min_letters`` letters that is found
    in at least ``min_count`` rows of ``words``.

    ``n`` counts its rows and ``n_near`` the words near it.  ``form`` is the most frequent word near
    it (of equally frequent ones the first in code-point order), with ``form_n``, if that is at
    least ``min_ratio`` times as frequent, else null.  ``root`` is found by going from form to form
    and names the group; a word without form is its own root.  Null words and other columns
    are ignored, and an empty table gives an empty result.
    """
    vocabulary = stored(
        words.where(F.length("word") >= max(min_letters, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count).withColumn("id", F.xxhash64("word")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("fall"), "near"))
    nearest = near_words(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.fall") >= F.col("n") * F.lit(min_ratio)
    nearest = stored(nearest.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                    F.when(is_form, -F.col("best.fall")).alias("form_n")), "nearest-words")
    roots = _follow(nearest.where("form is not null"))
    return vocabulary.join(nearest, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("form_n").cast("long").alias("form_n"))
