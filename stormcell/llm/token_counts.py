"""Token counts of a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character of a
word. The best segmentation's score and number of pieces are carried along, nothing else.
Ties and unknown characters follow the ``tokenizers`` library's unigram model with byte
fallback: of equal scores the piece that starts first wins, and an unknown character
counts as its UTF-8 bytes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space at the start of a word
UNKNOWN_PENALTY = 10.0
LONGEST_KEPT = 64
_counters: dict[str, "UnigramCounter"] = {}


def vocabulary_file(folder: str | None = None) -> str:
    """The piece list in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with unigram scores.

    The file lists pieces from frequent to rare without probabilities. By Zipf's law a
    piece's probability falls with its rank, so its score is minus the rank's logarithm.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Counts the pieces of the best segmentation of a text."""

    def __init__(self, pieces: list[tuple[str, float]], most: int = 400_000):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.most = most
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, which includes its leading mark."""
        scores, counts = [0.0], [0]
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        for end, found in enumerate(ends, 1):
            best, count, single = None, 0, False
            for length, score in sorted(found, reverse=True):  # the piece that starts first comes first
                total = scores[end - length] + score
                single |= length == 1
                if best is None or total > best:
                    best, count = total, counts[end - length] + 1
            if not single and (best is None or scores[-1] + self.unknown > best):
                best, count = scores[-1] + self.unknown, counts[-1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text. No piece spans two words, so words are counted one by one."""
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if not words[0]:
            del words[0]
        counts = list(map(self.known.get, words))
        if None in counts:
            new = {w: self.count_word(MARK + w) for w in {w for w, c in zip(words, counts) if c is None}}
            counts = [new[w] if c is None else c for w, c in zip(words, counts)]
            if len(self.known) > self.most:
                self.known.clear()
            self.known.update((w, c) for w, c in new.items() if len(w) <= LONGEST_KEPT)
        return sum(counts)


def counter(path: str) -> UnigramCounter:
    """The process's counter for a vocabulary file; it outlives a task."""
    if path not in _counters:
        _counters[path] = UnigramCounter(read_pieces(path))
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_chars, n_tokens`` for every row of ``docs`` (doc_id, text).

    A null text is empty and has no tokens. Repeated rows and null ids are counted like
    others; other columns are ignored.
    """
    path = vocabulary or vocabulary_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for batch in batches:
            numbers = [count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(numbers, pa.int64())],
                                             names=["doc_id", "n_chars", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"), text.alias("text"))
            .mapInArrow(run, "doc_id long, n_chars long, n_tokens long"))
