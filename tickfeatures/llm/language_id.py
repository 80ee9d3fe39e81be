"""Language identification by cross-parsing.

For each language a suffix automaton holds all substrings of a sample of labelled text.
A text is cut greedily into the longest phrases that the automaton knows; the language
that needs the fewest phrases, normalised to bits, wins.  A phrase costs the bits that name
its place in the sample and its length, and a letter that the sample lacks is spelled out, so
a language with a short sample gains nothing from its cheap places.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickfeatures.llm.common import quoted, read_table
from tickfeatures.llm.words import text_blocks
from tickfeatures.session import ship_package

UNKNOWN = "und"
# The labelled sample of a language: about PASSAGES passages of up to PASSAGE_CHARS
# characters from anywhere in its texts, of which SAMPLE_CHARS characters are used.
PASSAGES = 120
PASSAGE_CHARS = 1_000
SAMPLE_CHARS = 30_000
# Texts are parsed in pieces of this many characters, side by side.
PIECE = 512
SPACE, OTHER, PAD = 0, 1, 2
# Bits that a phrase's length and an unknown letter cost.
LENGTH_BITS, LETTER_BITS = 3.0, 16.0

Samples = tuple[tuple[str, str], ...]


def labelled_samples(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                     id_col: str = "doc_id") -> Samples:
    """(language, sample text) of every language in ``labelled`` that has letters.  Which
    passages are sampled depends on a hash of their document's id and their place in it;
    rows without label or text are left out."""
    n_passages = F.ceil(F.length("text") / F.lit(PASSAGE_CHARS)).cast("int")
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                           F.col(id_col).alias("id")).where("lang is not null and text <> ''")
    totals = rows.groupBy("lang").agg(F.sum(n_passages).alias("total"))

    def order(at: Column) -> Column:
        """A number from 0 to 1 for each passage."""
        return F.shiftrightunsigned(F.xxhash64("id", at), 11) / F.lit(float(2**53))

    places = F.filter(F.sequence(F.lit(0), n_passages - 1), lambda at: order(at) * F.col("total") < PASSAGES)
    picked = rows.join(F.broadcast(totals), "lang").select("lang", "id", "text", F.explode(places).alias("at")).select(
        "lang", order(F.col("at")).alias("order"),
        F.substring(F.col("text"), F.col("at") * PASSAGE_CHARS + 1, F.lit(PASSAGE_CHARS)).alias("passage")).collect()
    samples: dict[str, str] = {}
    for lang, _, passage in sorted(picked):
        samples[lang] = (samples.get(lang, "") + " " + _letters(passage))[:SAMPLE_CHARS]
    return tuple((lang, sample) for lang, sample in sorted(samples.items()) if sample.strip())


def _letters(text: str) -> str:
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the empty string."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            to = moves[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(code) == to:
                    moves[at][code] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


@lru_cache(maxsize=2)
def _parser(samples: Samples) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The code of each character; for all automata together, the state after each state
    and code (as ``~state`` where a new phrase begins); the start states; and the bits
    that a phrase costs in each language.  A letter that a sample lacks leads to the start
    state, where no other letter ends."""
    letters = Counter(c for _, text in samples for c in text if c != " ")
    alphabet = {c: i + PAD + 1 for i, c in enumerate(sorted(letters))}
    code_of = np.fromiter((OTHER if chr(c).isalpha() else SPACE for c in range(0x110000)), np.uint16, 0x110000)
    for c, code in alphabet.items():
        code_of[ord(c)] = code
    width, tables, roots, root = PAD + 1 + len(alphabet), [], [], 0
    for _, text in samples:
        moves = suffix_automaton([alphabet.get(c, SPACE) for c in text])
        restart = np.full(width, ~root, np.int32)
        for code, to in moves[0].items():
            restart[code] = ~(root + to)
        table = np.tile(restart, (len(moves), 1))
        for state, row in enumerate(moves):
            for code, to in row.items():
                table[state, code] = root + to
        table[:, PAD] = root + np.arange(len(moves))
        tables.append(table)
        roots.append(root)
        root += len(moves)
    bits = np.array([LENGTH_BITS + math.log2(max(2, len(text))) for _, text in samples])
    return code_of, np.concatenate(tables), np.array(roots, np.int32), bits


def phrase_counts(codes: np.ndarray, table: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and unknown letters in each row of ``codes`` (pieces by positions), for each
    automaton."""
    width, flat = table.shape[1], table.reshape(-1)
    state = np.repeat(roots[None, :].astype(np.int64), len(codes), axis=0)
    phrases = np.ones(state.shape, np.int32)
    unknown = np.zeros(state.shape, np.int32)
    for column in np.ascontiguousarray(codes.T.astype(np.int64)):
        to = flat[state * width + column[:, None]]
        missed = to >> 31
        phrases -= missed
        state = (to ^ missed).astype(np.int64)
        unknown += (state == roots) & (column[:, None] != PAD)
    return phrases, unknown


def _identify(batches: Iterator[pa.RecordBatch], samples: Samples) -> Iterator[pa.RecordBatch]:
    """The batches without their last column, the text, and with its language and score."""
    code_of, table, roots, bits = _parser(samples)
    names = [lang for lang, _ in samples]
    for batch in batches:
        for block in text_blocks(batch.column(batch.num_columns - 1)):
            pieces, owner, n_letters = [], [], np.zeros(len(block), np.int64)
            for i in range(len(block)):
                text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace").lower()
                codes = code_of[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
                n_letters[i] = np.count_nonzero(codes)
                if n_letters[i]:
                    keep = codes != SPACE
                    keep[1:] |= codes[:-1] != SPACE
                    codes = codes[keep]
                    rows = -(-len(codes) // PIECE)
                    pieces.append(np.pad(codes, (0, rows * PIECE - len(codes)), constant_values=PAD).reshape(rows, PIECE))
                    owner += [i] * rows
            langs, scores = [UNKNOWN] * len(block), np.zeros(len(block))
            if pieces:
                costs = np.zeros((len(block), len(names)))
                phrases, unknown = phrase_counts(np.concatenate(pieces), table, roots)
                np.add.at(costs, owner, phrases * bits + unknown * LETTER_BITS)
                best = costs.argmin(axis=1)
                total = costs.sum(axis=1)
                for i in np.flatnonzero(n_letters):
                    langs[i] = names[best[i]]
                    rest = (total[i] - costs[i, best[i]]) / max(1, len(names) - 1)
                    scores[i] = 1 - costs[i, best[i]] / rest if len(names) > 1 else 1.0
            yield _answered(batch.slice(block.first, len(block)), langs, np.clip(scores, 0, 1))


def _answered(batch: pa.RecordBatch, langs: list[str], scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores)],
                                      [*batch.schema.names[:-1], "lang_pred", "score"])


def _unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _answered(batch, [UNKNOWN] * len(batch), np.zeros(len(batch)))


def identify_languages(docs: DataFrame, samples: Samples, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1: how far the language is ahead of
    the mean of the others) for every row.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    there are no samples; of languages with equal costs the first by name wins.
    Repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(id_col, F.col(text_col).alias("_text"))
    schema = StructType([rows.schema[0], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(partial(_identify, samples=samples) if samples else _unknown, schema)


def fill_languages(docs: DataFrame, samples: Samples, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with the predicted language where
    ``lang_col`` is null.  Without samples no language can be told, and all rows stay as they are."""
    if not samples:
        return docs
    row = F.struct(*[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("row")
    found = identify_languages(docs.select(row, F.col(text_col).alias("text")), samples, "row")
    filled = [F.coalesce(F.col(f"row.c{i}"), "lang_pred") if c == lang_col else F.col(f"row.c{i}")
              for i, c in enumerate(docs.columns)]
    return found.where(F.col("lang_pred") != UNKNOWN).select(*[f.alias(c) for f, c in zip(filled, docs.columns)])


def in_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to one of ``folds`` parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    found = identify_languages(docs, labelled_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
