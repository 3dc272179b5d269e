"""Two ways to find where texts may hold a known passage with some words edited.

Both name places: a word of the text, the passage, and the passage's word that it matches.

``Walks`` maps edit distance to Hamming distance by the CGK embedding. A random walk goes
along a window of words; at each step it notes the word it stands on, then moves on or
stays, by a random bit that depends on step and word. Two windows a few edits apart fall
back into step and agree in most places. A few sampled places make a key, and windows of a
passage's size that share a key with it are found. More walks find more passages; their
number follows from the wanted recall. Half of the walks go backwards from a window's end,
so that passages cut off by either end of a text are found as well.

``Pieces`` misses nothing: a passage within ``e`` edits, cut into ``e + 1`` pieces, has one
that is unchanged.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from stormcell.llm.words import BASE, Words, mix

#: Of longer pieces only so many words are looked up, which finds no less.
PIECE_WORDS = 8
#: Places that make a key, and keys taken from each walk.
SAMPLED = 4
KEYS_PER_WALK = 4
#: Walks take no more steps, however long the passage is.
MOST_STEPS = 64
MOST_WALKS = 512
#: Passages whose sizes differ by less than this factor share a window size.
SIZE_STEP = 1.25
#: Windows followed at the same time, to bound memory.
STEP = 20_000
U = np.uint64

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Passages:
    """Word hashes of all passages; passage ``k`` has ``sizes[k]`` from ``first[k]`` on and may have ``allowed[k]`` edits."""

    words: Words
    first: np.ndarray
    sizes: np.ndarray
    allowed: np.ndarray


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``sizes`` says, in one row."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def holds(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted ``table``."""
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Table:
    """Keys of passages, with the passage's number and the place in it that each belongs to."""

    def __init__(self, keys: np.ndarray, members: np.ndarray, offsets: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.members, self.offsets = keys[order], members[order], offsets[order]

    def look_up(self, keys: np.ndarray, places: np.ndarray) -> Iterator[Hits]:
        """Text place, passage and passage place for each of ``keys`` that is here, in parts of bounded size."""
        here = np.flatnonzero(holds(self.keys, keys))
        low = np.searchsorted(self.keys, keys[here], "left")
        n = np.searchsorted(self.keys, keys[here], "right") - low
        for part in np.split(np.arange(len(here)), np.searchsorted(np.cumsum(n), np.arange(STEP, n.sum(), STEP))):
            if len(part):
                row = spread(low[part], n[part])
                yield np.repeat(places[here[part]], n[part]), self.members[row], self.offsets[row]


def pieces(n_words: int, edits: int) -> list[tuple[int, int]]:
    """First word and size of ``edits + 1`` pieces of about equal size."""
    edges = [n_words * i // (edits + 1) for i in range(edits + 2)]
    return [(a, min(b - a, PIECE_WORDS)) for a, b in zip(edges, edges[1:])]


class Pieces:
    """Finds passages by an unchanged piece."""

    def __init__(self, passages: Passages):
        by_size: dict[int, list[tuple[int, int, int]]] = {}
        for k, (first, n, edits) in enumerate(zip(passages.first.tolist(), passages.sizes.tolist(), passages.allowed.tolist())):
            for offset, size in pieces(n, edits):
                by_size.setdefault(size, []).append((first + offset, k, offset))
        self.tables = {}
        for size, rows in by_size.items():
            at, members, offsets = np.array(rows, np.int64).T
            self.tables[size] = Table(passages.words.windows(size)[0][at], members, offsets)

    def hits(self, words: Words) -> Iterator[Hits]:
        for size, table in self.tables.items():
            keys, whole = words.windows(size)
            places = np.flatnonzero(whole)
            yield from table.look_up(keys[places], places)


def follow(coins: np.ndarray, at: np.ndarray, direction: int, steps: np.ndarray) -> list[np.ndarray]:
    """Where the walks that start ``at`` stand at each step.

    Walk ``i`` takes ``steps[i]`` steps, which must not grow with ``i``. ``coins`` holds 64 random bits for every word.
    """
    stands = []
    for step, walking in enumerate(np.searchsorted(-steps, -np.arange(steps.max(initial=0)), "left").tolist()):
        at = at[:walking] if not step else (at + direction * (coins[at] >> U(step - 1) & U(1)).astype(np.int64))[:walking]
        stands.append(at)
    return stands


class Walks:
    """Finds passages by sampled places of their embedding."""

    def __init__(self, passages: Passages, walks: int):
        hashes, draw = passages.words.hashes, random.Random(1)
        self.vocabulary = np.unique(hashes[spread(passages.first, passages.sizes)])
        self.most_allowed = int(passages.allowed.max(initial=0))
        band = np.floor(np.log(passages.sizes) / np.log(SIZE_STEP) + 1e-9)
        windows = np.floor(SIZE_STEP ** band + 1e-9).astype(np.int64)
        #: For each window size, largest first, the least number of its words that passages must have.
        self.least_known = {size: size - int(passages.allowed[windows == size].max()) for size in np.unique(windows)[::-1].tolist()}
        members = np.argsort(-windows, kind="stable")
        first, last, windows = passages.first[members], (passages.first + passages.sizes - 1)[members], windows[members]
        #: For each walk, the places sampled from windows of each size, and the passages' keys.
        self.walks: list[tuple[dict[int, list[list[int]]], Table]] = []
        for walk in range(walks):
            samples = {}
            for size in self.least_known:
                steps = min(size, MOST_STEPS)
                samples[size] = [sorted(draw.sample(range(steps), min(SAMPLED, steps))) for _ in range(KEYS_PER_WALK)]
            keys, places, row = self.keys(hashes, mix(hashes, walk + 1), -1 if walk % 2 else 1, last if walk % 2 else first, windows, samples)
            self.walks.append((samples, Table(keys, members[row], places - first[row])))

    @staticmethod
    def keys(hashes: np.ndarray, coins: np.ndarray, direction: int, start: np.ndarray, windows: np.ndarray,
             samples: dict[int, list[list[int]]]) -> Hits:
        """All keys of windows (start and size, largest first), the first word that each key is made of, and the window's row."""
        stands = follow(coins, start, direction, np.minimum(windows, MOST_STEPS))
        keys, places, rows = [], [], []
        for size, sampled in samples.items():
            a, b = np.searchsorted(-windows, [-size, 1 - size]).tolist()
            for number, steps in enumerate(sampled if a < b else []):
                key = np.full(b - a, size * KEYS_PER_WALK + number, U)
                for step in steps:
                    key *= U(BASE)
                    key += hashes[stands[step][a:b]]
                keys.append(key)
                places.append(stands[steps[0]][a:b])
                rows.append(np.arange(a, b))
        return np.concatenate(keys), np.concatenate(places), np.concatenate(rows)

    def hits(self, words: Words) -> Iterator[Hits]:
        # Empty words around every text let windows begin before it or end after it.
        n, widest = np.diff(words.first), max(self.least_known)
        around = np.minimum(n, self.most_allowed)
        first = widest + np.cumsum(n + 2 * around) - n - around
        hashes = np.zeros(2 * widest + int((n + 2 * around).sum()), U)
        places = spread(first, n)
        hashes[places] = words.hashes
        word_at = np.zeros(len(hashes), np.int64)
        word_at[places] = np.arange(len(places))
        # A window that lacks too many words of all passages is within the allowed edits of none.
        known = np.concatenate([[0], np.cumsum(holds(self.vocabulary, hashes))])
        live = [np.flatnonzero(known[size:] - known[:-size] >= least) for size, least in self.least_known.items()]
        windows = np.repeat(list(self.least_known), [len(at) for at in live])
        start = np.concatenate(live)
        for walk, (samples, table) in enumerate(self.walks):
            coins, direction = mix(hashes, walk + 1), -1 if walk % 2 else 1
            begin = start + windows - 1 if walk % 2 else start
            for a in range(0, len(start), STEP):
                keys, at, _ = self.keys(hashes, coins, direction, begin[a: a + STEP], windows[a: a + STEP], samples)
                for place, members, offsets in table.look_up(keys, at):
                    yield word_at[place], members, offsets


@lru_cache
def walks_for(recall: float, most_edits: float) -> int:
    """How many walks find a share ``recall`` of passages that have as many edits as allowed.

    Measured on made-up passages of several sizes with random words changed, added and
    removed; the number doubles until the share is reached for every size.
    """
    draw, copies = random.Random(2), 400
    new = lambda n: [f"{draw.getrandbits(48):x}" for _ in range(n)]
    trials = []
    for size in (8, 15, 30, 60, 120):
        originals, texts = [new(size) for _ in range(copies)], []
        for words in originals:
            edited = list(words)
            for _ in range(int(most_edits * size)):
                at, (removed, added) = draw.randrange(len(edited)), draw.choice([(1, 1), (1, 0), (0, 1)])
                edited[at: at + removed] = new(added)
            texts.append(" ".join(new(10) + edited + new(10)).encode())
        known = Words([" ".join(w).encode() for w in originals])
        sizes = np.diff(known.first)
        trials.append((Passages(known, known.first[:-1], sizes, (most_edits * sizes).astype(np.int64)), Words(texts)))
    walks = 2
    while walks < MOST_WALKS:
        for passages, words in trials:
            found = {k for at, members, _ in Walks(passages, walks).hits(words)
                     for k in members[members == np.searchsorted(words.first, at, "right") - 1].tolist()}
            if len(found) < recall * copies:
                break
        else:
            return walks
        walks *= 2
    return walks
