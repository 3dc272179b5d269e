"""Aligning the tokens of a byte-level tokenizer with those of a sentence-piece tokenizer.

Both tokenize a whole text. Where both have a token that starts with a space at the same byte,
the text is cut, which gives windows of about a word. A window is known by its token ids, and
the same windows return all over a corpus, so each task aligns a window once and remembers it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.llm.scratch import keep
from stormcell.llm.tokens import SPACE, WordEncoder, tokenizer_file
from stormcell.llm.words import chunks
from stormcell.operators.joins import bounded_broadcast

PIECE_SPACE = "▁"
MOST_WINDOWS = 1_000_000
#: Windows whose ids take more bytes are aligned each time.
LONGEST_KEPT = 256
#: Parts the ids of both sides; no token has this id.
BETWEEN = b"\xff" * 4
LONGEST_WORD = 64
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, n: long>>"


def piece_file(folder: str | None = None) -> str:
    """The sentence-piece vocabulary in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts with a sentence-piece model; ids are little-endian uint32 bytes.

    No piece goes on after a space, so a text's ids are those of its words. Ids of short words are remembered.
    """

    def __init__(self, path: str, most: int = 1_500_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.most = most
        self.known: dict[str, bytes] = {}
        self.spaced = np.array([p.startswith(b" ") for p in self.pieces()])

    def pieces(self) -> list[bytes]:
        """Each id's bytes."""
        model, out = self.model, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            out.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(PIECE_SPACE, " ").encode())
        return out

    def direct(self, text: str) -> bytes:
        return array("I", self.model.encode(text)).tobytes()

    def apart(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word. Words without spaces are encoded together and told apart by the pieces that start with one."""
        ids = self.direct(" ".join(words))
        starts = (np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")]) * 4).tolist()
        return {w: ids[a:b] for w, a, b in zip(words, starts, [*starts[1:], len(ids)])}

    def encode(self, text: str) -> bytes:
        words = text.split(" ")
        if "" in words or PIECE_SPACE in text:  # neighbouring spaces may share a piece
            return self.direct(text)
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > self.most:
                self.known.clear()
            new = list(dict.fromkeys(w for w, i in zip(words, ids) if i is None))
            made = self.apart(new)
            self.known.update((w, i) for w, i in made.items() if len(w) <= LONGEST_WORD)
            ids = [made[w] if i is None else i for w, i in zip(words, ids)]
        return b"".join(ids)


class Aligner:
    """Aligns texts token by token and remembers windows by their token ids."""

    def __init__(self, byte_path: str, piece_path: str, most: int = MOST_WINDOWS):
        self.a, self.b = WordEncoder(byte_path), PieceEncoder(piece_path)
        self.a.tokenizer.encode_special_tokens = True  # the names of special tokens are plain text here
        alphabet = byte_alphabet()
        vocabulary = {i: piece for piece, i in self.a.tokenizer.get_vocab().items()}
        special = self.a.tokenizer.get_added_tokens_decoder()
        self.bytes_a = [b"" if i in special else bytes(map(alphabet.get, vocabulary.get(i, ""))) for i in range(max(vocabulary) + 1)]
        self.bytes_b = self.b.pieces()
        self.sizes = [list(map(len, pieces)) for pieces in (self.bytes_a, self.bytes_b)]
        self.names = list(map(str, range(max(map(len, self.sizes)))))
        self.lengths = [np.array(size) for size in self.sizes]
        self.spaced = [np.array([p.startswith(b" ") for p in pieces]) for pieces in (self.bytes_a, self.bytes_b)]
        self.most = most
        #: What ``align`` found for a window, by the ids of both sides.
        self.known: dict[bytes, tuple] = {}

    def align(self, ids_a: bytes, ids_b: bytes) -> tuple[str, int, bytes, bytes]:
        """Align a window: its groups and their number, its text, and its links as 64-bit numbers.

        Two pointers move through the tokens. The one whose token ends first goes on, and a group is
        complete when both end.
        """
        a, b = (memoryview(ids).cast("I").tolist() for ids in (ids_a, ids_b))
        text = b"".join([self.bytes_a[t] for t in a])
        if text != b"".join([self.bytes_b[t] for t in b]):
            return "", 0, b"", b""  # the text will not match either
        (size_a, size_b), name = self.sizes, self.names
        groups, links, i, j, n = [], [], 0, 0, len(a)
        x, y = a[0], b[0]
        end_a, end_b, left, right = size_a[x], size_b[y], name[x], name[y]
        while True:
            links.append(x << 32 | y)
            if end_a < end_b:
                i += 1
                x = a[i]
                end_a += size_a[x]
                left += "," + name[x]
            elif end_b < end_a:
                j += 1
                y = b[j]
                end_b += size_b[y]
                right += "," + name[y]
            else:
                groups.append(left + "|" + right)
                i, j = i + 1, j + 1
                if i == n:
                    return ";".join(groups), len(groups), text, array("q", links).tobytes()
                x, y = a[i], b[j]
                end_a, end_b, left, right = end_a + size_a[x], end_b + size_b[y], name[x], name[y]

    def windows(self, text: str) -> tuple[int, int, list[tuple]] | None:
        """Numbers of tokens on both sides and the text's aligned windows, or None if the tokens do not spell the text."""
        raw_a, raw_b = self.a.encode(" " + text), self.b.encode(text)
        ids = [np.frombuffer(r, "<u4") for r in (raw_a, raw_b)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.lengths, ids)]
        if ends[0][-1] != ends[1][-1]:
            return None
        before = [np.flatnonzero(spaced[i[1:]]) for spaced, i in zip(self.spaced, ids)]
        _, x, y = np.intersect1d(ends[0][before[0]], ends[1][before[1]], assume_unique=True, return_indices=True)
        cuts_a, cuts_b = ([0, *(4 * (b[at] + 1)).tolist(), len(r)] for b, at, r in zip(before, (x, y), (raw_a, raw_b)))
        keys = [raw_a[a:b] + BETWEEN + raw_b[c:d] for a, b, c, d in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        found = list(map(self.known.get, keys))
        if None in found:
            new = {}
            for at, window in enumerate(found):
                if window is None:
                    key = keys[at]
                    if key not in new:
                        new[key] = self.align(raw_a[cuts_a[at]:cuts_a[at + 1]], raw_b[cuts_b[at]:cuts_b[at + 1]])
                    found[at] = new[key]
            self.known.update((k, w) for k, w in new.items() if len(k) <= LONGEST_KEPT)
        return len(ids[0]), len(ids[1]), found

    def rows(self, texts: list[str]) -> Iterator[tuple]:
        """Per text: tokens on both sides, groups, links, the groups' ids, and the distinct links with how often each occurs."""
        for text in texts:
            if len(self.known) > self.most:
                self.known.clear()
            aligned = self.windows(text) if text else None
            if aligned:
                n_a, n_b, found = aligned
                groups, n_groups, spelt, links = zip(*found)
                if b"".join(spelt) == (" " + text).encode():
                    pairs, n = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                    yield n_a, n_b, sum(n_groups), int(n.sum()), ";".join(groups), pairs, n
                    continue
            yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)


_aligners: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Tokenize every text of ``docs`` (doc_id, text) twice and align the tokens by the bytes they stand for.

    The byte-level tokenizer reads the text with a space before it, as the other one adds one itself.
    Names of special tokens are plain text. A text that is null or empty, or that one of the tokenizers
    changes, has no tokens: its numbers are 0. Null and repeated ids are kept, other columns are ignored.

    Returns a row per row of ``docs``: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups`` (the text cut at all
    bytes where both have a token end), ``n_links`` (pairs of tokens that share bytes), ``groups`` (``a1,a2|b1;a3|b2``,
    ids of the first and second tokenizer) and ``pairs``: each distinct link as first id * 2**32 + second id, with its count.
    """
    paths = byte_path or tokenizer_file(), piece_path or piece_file()
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if paths not in _aligners:  # it outlives a task, so later tasks find windows known
            _aligners[paths] = Aligner(*paths)
        for (ids,), texts in chunks(batches):
            *numbers, groups, pairs, n = zip(*_aligners[paths].rows([t.decode() for t in texts]))
            links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(n).astype(np.int64))], ["pair", "n"])
            offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(c, pa.int64()) for c in numbers), pa.array(groups, pa.string()),
                                              pa.ListArray.from_arrays(offsets, links)],
                                             names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return source.mapInArrow(run, SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its ``total`` of links in the whole corpus, and whether it is the ``best`` of its second token (ties included)."""
    counts = aligned.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.n").alias("total"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("total") == F.max("total").over(second))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace the ``pairs`` of ``align_tokens``' rows by ``n_best``, the links that are the commonest of the corpus for
    their second token, and ``count_sum``, the sum over all links of how often the corpus has the same link."""
    rows = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = keep(pair_counts(rows), "pair-counts")
    links = rows.select("row", F.explode("pairs").alias("p")).select("row", "p.pair", "p.n")
    scores = (links.join(bounded_broadcast(counts), "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")))
    return rows.drop("pairs").join(scores, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")
