"""Token ids of whole texts, made by the ``tokenizers`` library once per distinct word.

A byte-level tokenizer starts a new piece at every single space, which it joins to the
word after it. So the ids of a text are those of its words in order, each with its space.
Words repeat, and their ids are remembered.
"""

from __future__ import annotations

import os
import re

import numpy as np

#: Marks after a word are pieces of their own, so a word is known with and without them.
MARKS = re.compile(r"(?<=[A-Za-z0-9À-ÖØ-öø-ÿ])[.,;:!?]+\Z")
SPACE = "\u0120"  # how byte-level vocabularies write a space
LONGEST_KEPT = 64
_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder:
    """Encodes texts with one byte-level tokenizer file; ids are little-endian uint32 bytes."""

    def __init__(self, path: str, most: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for piece, i in vocabulary.items() if piece.startswith(SPACE)]] = True
        self.most = most
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def direct(self, text: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4").tobytes()

    def after_spaces(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it. Words without white space are encoded
        together and told apart by the pieces that start with a space."""
        plain = [w for w in words if w.split() == [w]]
        ids = self.direct("".join([" " + w for w in plain]))
        starts = (np.flatnonzero(self.after_space[np.frombuffer(ids, "<u4")]) * 4).tolist()
        made = {w: ids[a:b] for w, a, b in zip(plain, starts, [*starts[1:], len(ids)])}
        return [made[w] if w in made else self.direct(" " + w) for w in words]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that are not known yet; all but very long ones are remembered."""
        if len(self.known) > self.most:
            self.known.clear()
        stems = {w: MARKS.sub("", w) for w in words}
        new = [s for s in dict.fromkeys(stems.values()) if s not in self.known]
        made = dict(zip(new, self.after_spaces(new)))
        for word, stem in stems.items():
            if word != stem:
                marks = word[len(stem):]
                if marks not in self.marks:
                    self.marks[marks] = self.direct(marks)
                made[word] = (made.get(stem) or self.known[stem]) + self.marks[marks]
        self.known.update((w, i) for w, i in made.items() if len(w) <= LONGEST_KEPT)
        return made

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            new = list(dict.fromkeys(w for w, i in zip(words, ids) if i is None))
            # White space next to a space may belong to one piece with it.
            if any(not w or w[0].isspace() for w in new) or any(s in text for s in self.special):
                return self.direct(text)
            made = self.learn(new)
            ids = [made[w] if i is None else i for w, i in zip(words, ids)]
        return self.direct(first) + b"".join(ids)


def encoder(path: str) -> WordEncoder:
    """The process's encoder for ``path``; it outlives a task, so later tasks find words known."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
