"""Sampled SentencePiece encoding, and decoding that gives the text back exactly.

All ways to cut a text into pieces of the vocabulary form a lattice.  Forward filtering
sums the weights of the ways that lead to each place, and backward sampling draws one
way from the end.  The draws are seeded by the row's key, so a row always gets the same
pieces.  Bytes without a piece of their own are kept as byte pieces.

No piece goes over the end of a word into the space after it, so the lattice falls
apart at these places, and the part of each distinct word is filtered once for a block of texts.
A word of more than ``LONG_WORD`` bytes (text without spaces) is cut into parts of about that
size, which are filtered side by side; no piece goes over such a cut.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfeatures.llm.common import read_table
from tickfeatures.llm.words import Block, BYTE_CODES, mix, SpanHashes, text_blocks
from tickfeatures.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
# How sharply likely segmentations are preferred; 0 draws all of them equally often.
SHARPNESS = 1.0
# Texts are encoded in blocks of about this size, which bounds the lattices in memory.
BLOCK_BYTES = 1 << 19
LONG_WORD = 1024
# Numbers that keep apart the draws within a word, and the words of a text.
STEPS = np.random.default_rng(5).integers(0, 1 << 63, 1 << 16, dtype=np.uint64)
PLACE = np.uint64(0xE7037ED1A0B428DB)


@dataclass
class Vocabulary:
    """Pieces as bytes, with a space for the space mark; and those of the lattice by their
    length: sorted hashes, ids and log weights.  ``begins`` tells which first 20 bits
    occur among the hashes of pieces' beginnings, so most spans need not be extended."""

    pieces: list[bytes]
    begins: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a SentencePiece model file with byte pieces.  Its scores are merge ranks, so a
    piece's weight follows Zipf's law in its rank; byte pieces weigh less than any other."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces, weights = [b""] * model.get_piece_size(), {}
    lowest = -2 * math.log(model.get_piece_size() + 2)
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            pieces[i] = bytes([int(name[3:5], 16)])
            weights.setdefault(pieces[i], (i, lowest))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i] = name.replace("▁", " ").encode()
            if " " not in pieces[i].decode().lstrip(" "):
                weights[pieces[i]] = (i, -math.log(2 - model.get_score(i)))
    if any(bytes([b]) not in weights for b in range(256)):
        raise ValueError(f"{path} lacks byte pieces, so some texts could not be decoded exactly")
    by_length, begins = {}, np.zeros(1 << 20, bool)
    for n in range(1, max(map(len, weights)) + 1):
        longer = b"".join({p[:n] for p in weights if len(p) >= n})
        starts = np.arange(0, len(longer), n)
        hashes = SpanHashes(BYTE_CODES[np.frombuffer(longer, np.uint8)]).hashes(starts, starts + n)
        begins[hashes >> np.uint64(44)] = True
        same = [p for p in weights if len(p) == n]
        starts = np.arange(len(same)) * n
        hashes = SpanHashes(BYTE_CODES[np.frombuffer(b"".join(same), np.uint8)]).hashes(starts, starts + n)
        order = np.argsort(hashes)
        by_length[n] = (hashes[order], np.array([weights[p][0] for p in same], np.int32)[order],
                        np.array([weights[p][1] for p in same])[order])
    return Vocabulary(pieces, begins, by_length)


class Lattice:
    """The filtered lattices of some distinct words, one after the other.

    A word of ``n`` bytes has places 0 to ``n``.  Each place has a row for every piece that
    can end there, from row ``first`` on; ``bounds`` holds their summed probabilities."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        sizes = stops - starts
        word = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.cumsum(sizes) - sizes
        at = np.arange(len(word)) - offsets[word]
        sums = SpanHashes(BYTE_CODES[data[starts[word] + at]])
        begin, length, piece, weight = [], [], [], []
        fits, rest = np.arange(len(word)), sizes[word] - at
        for n, (hashes, ids, weights) in vocabulary.by_length.items():
            fits = fits[rest[fits] >= n]
            found = sums.hashes(fits, fits + n)
            maybe = vocabulary.begins[found >> np.uint64(44)]
            fits, found = fits[maybe], found[maybe]
            if not len(hashes):
                continue
            row = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit = hashes[row] == found
            begin.append(fits[hit])
            length.append(np.full(hit.sum(), n))
            piece.append(ids[row[hit]])
            weight.append(weights[row[hit]])
        begin, length = np.concatenate(begin), np.concatenate(length)
        # A word's places follow those of the words before it, which have one more than bytes.
        start = begin + word[begin]
        order = np.argsort(start + length, kind="stable")
        start, length, end = start[order], length[order], (at[begin] + length)[order]
        stop, ways = start + length, SHARPNESS * np.concatenate(weight)[order]
        total = np.zeros(len(word) + len(sizes))
        # Sums of the ways to each place, as logarithms: first bytes of all words, then second ones, ...
        longest = sizes.max(initial=0)
        by_end = np.argsort(end.astype(np.uint16 if longest < 1 << 16 else np.int64), kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.bincount(end, minlength=longest + 1))])
        for low, high in zip(steps[1:-1], steps[2:]):
            rows = by_end[low:high]
            ways[rows] += total[start[rows]]
            first = np.flatnonzero(np.diff(stop[rows], prepend=-1))
            total[stop[rows[first]]] = np.logaddexp.reduceat(ways[rows], first)
        shares = np.cumsum(np.exp(ways - total[stop]))
        last = np.append(stop[1:] != stop[:-1], True)[:len(stop)]
        before = np.concatenate([[0.0], shares[last]])[np.cumsum(last) - last]
        self.bounds = np.where(last, 1.0, shares - before)
        rows = np.bincount(stop, minlength=len(total))
        self.first = np.cumsum(rows) - rows
        self.piece = np.concatenate(piece)[order]
        self.before = np.where(end == length, -1, start)
        self.ends = offsets + np.arange(len(sizes)) + sizes

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the numbered ``words`` in order, and how many each of them has."""
        word, place, drawn, owners = np.arange(len(words)), self.ends[words], [], []
        while len(word):
            u = (mix(seeds[word] + STEPS[len(drawn) % len(STEPS)]) >> np.uint64(12)) / 2.0**52
            at = self.first[place]
            more = np.flatnonzero(self.bounds[at] <= u)
            while len(more):
                at[more] += 1
                more = more[self.bounds[at[more]] <= u[more]]
            drawn.append(self.piece[at])
            owners.append(word)
            place = self.before[at]
            word, place = word[place >= 0], place[place >= 0]
        if not drawn:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        # The pieces were drawn from the end, so later draws stand first.
        order = np.argsort(np.concatenate(owners[::-1]), kind="stable")
        return np.concatenate(drawn[::-1])[order], np.bincount(np.concatenate(owners), minlength=len(words))


def word_starts(block: Block) -> np.ndarray:
    """Where the words of the block begin, each with the spaces before it, and the parts of long
    words.  A part begins with a whole character."""
    space = block.data == 32
    begins = np.zeros(len(space), bool)
    begins[1:] = space[1:] & ~space[:-1]
    begins[block.offsets[:-1][block.offsets[:-1] < len(space)]] = True
    starts = np.flatnonzero(begins)
    stops = np.append(starts[1:], len(space))
    for i in np.flatnonzero(stops[:len(starts)] - starts > LONG_WORD):
        # The last three bytes are left out, so that moving a cut cannot leave the word.
        cuts = np.arange(starts[i] + LONG_WORD, stops[i] - 3, LONG_WORD)
        for _ in range(3):
            cuts += block.data[cuts] & 0xC0 == 0x80
        begins[cuts] = True
    return np.flatnonzero(begins)


def sampled_words(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                  seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all words in order, and how many each has.  A text longer than a block is
    done in slices of the block's size, so its lattices are never in memory together."""
    pieces, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    edges = np.append(np.searchsorted(starts, np.arange(0, len(data), BLOCK_BYTES)), len(starts))
    for low, high in zip(edges[:-1], edges[1:]):
        if low < high:
            begin = starts[low]
            part, at, to = data[begin:stops[high - 1]], starts[low:high] - begin, stops[low:high] - begin
            _, example, word = np.unique(SpanHashes(BYTE_CODES[part]).hashes(at, to), return_index=True, return_inverse=True)
            found, n = Lattice(vocabulary, part, at[example], to[example]).sample(word, seeds[low:high])
            pieces.append(found)
            counts.append(n)
    return np.concatenate(pieces), np.concatenate(counts)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), BLOCK_BYTES):
            starts = word_starts(block)
            stops = np.append(starts[1:], len(block.data)) if len(starts) else starts
            first = np.searchsorted(starts, block.offsets)
            text = np.repeat(np.arange(len(block)), np.diff(first))
            rows = batch.slice(block.first, len(block))
            keys = rows.column("seed").to_numpy().view(np.uint64)
            seeds = mix(keys[text] + (np.arange(len(starts)) - first[:-1][text]).astype(np.uint64) * PLACE)
            pieces, counts = sampled_words(vocabulary, block.data, starts, stops, seeds)
            offsets = np.concatenate([[0], np.cumsum(counts)])[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("text"), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(pieces), mask=rows.column("text").is_null())],
                ["id", "text", "pieces"])


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` and ``pieces`` (ids of the model's pieces) for every row.

    A null text has null pieces, an empty one none.  Rows equal in id and text get the
    same pieces.  The model file is read by Spark's driver only.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("seed"))
    encoded = rows.mapInArrow(partial(_encode, vocabulary=load_vocabulary(model_path)),
                              f"id {kind}, text string, pieces array<int>")
    return encoded.withColumnRenamed("id", id_col)


def _decode(batches: Iterator[pa.RecordBatch], pieces: list[bytes], column: str) -> Iterator[pa.RecordBatch]:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    for batch in batches:
        lists = batch.column(column)
        ids = lists.flatten().to_numpy()
        n = sizes[ids]
        ends = np.concatenate([[0], np.cumsum(n)])
        text = data[np.repeat(starts[ids] - ends[:-1], n) + np.arange(ends[-1])]
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        offsets = ends[np.concatenate([[0], np.cumsum(lengths)])]
        decoded = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text))
        decoded = pa.compute.if_else(lists.is_valid(), decoded.cast(pa.string()), None)
        yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the pieces stand for (null for null).
    A column already named ``decoded`` is replaced."""
    ship_package(encoded.sparkSession)
    rows = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(partial(_decode, pieces=load_vocabulary(model_path).pieces, column=pieces_col),
                           f"{schema}, decoded string")


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _round_trip(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in _decode(_encode(batches, vocabulary), vocabulary.pieces, "pieces"):
        text, decoded = batch.column("text"), batch.column("decoded")
        digests = [hashlib.sha256(x.as_buffer()).hexdigest() if x.is_valid else None for x in decoded]
        same = pa.compute.fill_null(pa.compute.equal(text, decoded), True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.compute.fill_null(batch.column("pieces").value_lengths(), 0).cast(pa.int64()),
             batch.column("pieces"), pa.array(digests, pa.string()), same],
            ["doc_id", "n_pieces", "pieces", "decoded_sha256", "lossless"])


def encoded_and_decoded(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's pieces, and whether they give back its text exactly; both are done
    in one pass, so the texts do not leave the task that reads them."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("doc_id").alias("seed"))
    return rows.mapInArrow(partial(_round_trip, vocabulary=load_vocabulary(model_path)),
                           "doc_id long, n_pieces long, pieces array<int>, decoded_sha256 string, lossless boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled pieces of every document's whole text, checked by decoding them."""
    return encoded_and_decoded(read_table(spark, data_dir, "documents"), default_model())
