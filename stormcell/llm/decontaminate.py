"""Benchmark passages in training texts, also slightly edited ones.

Edit distance has no direct index. Texts are searched by an embedding under which slightly
edited passages still agree in many places (see ``edit_search``), repeated until the wanted
recall is reached. Around each place found, the text must hold enough of the item's words;
then the word edit distance is computed exactly, so nothing is reported by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.edit_search import Passages, Pieces, Walks, holds, spread, walks_for
from stormcell.llm.words import Words, chunks, mix

MOST_EDITS = 0.2
RECALL = 0.99
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 32 << 20
SCHEMA = "doc_id long, item_id long, distance long, first_word long, n_words long"
U = np.uint64


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The smallest edit distance between ``item`` and any stretch of ``text``: distance, start and end."""
    n = len(text)
    # Where equal distances meet, the latest start wins: the shortest stretch.
    cost, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    steps = np.arange(n + 1)
    for i, word in enumerate(item.tolist(), 1):
        take, skip = cost[:-1] + (text != word), cost[1:] + 1
        new = np.concatenate([[i], np.minimum(take, skip)])
        begin = np.concatenate([[0], np.where(take <= skip, start[:-1], start[1:])])
        # Extra words of the text cost one each: a running minimum of cost minus place.
        level = (new - steps) * (n + 1) - begin
        run = np.minimum.accumulate(level)
        cost, start = -(-run // (n + 1)) + steps, (-run) % (n + 1)
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class Finder:
    """Searches texts for a block of benchmark items, with ``walks`` of the embedding; 0 looks for unchanged pieces."""

    def __init__(self, items: list[tuple[int, bytes]], most_edits: float, walks: int):
        words = Words([t for _, t in items], lower=True)
        sizes = np.diff(words.first)
        full = np.flatnonzero(sizes)
        self.ids = [items[k][0] for k in full.tolist()]
        self.first, self.sizes = words.first[full], sizes[full]
        self.allowed = (most_edits * self.sizes).astype(np.int64)
        self.hashes = words.hashes
        #: Hashes of each item's number and one of its words.
        self.members = np.unique(mix(words.hashes ^ mix(np.repeat(np.arange(len(full)), self.sizes).astype(U))))
        passages = Passages(words, self.first, self.sizes, self.allowed)
        self.index = None if not self.ids else Walks(passages, walks) if walks else Pieces(passages)

    def candidates(self, words: Words) -> Iterator[np.ndarray]:
        """Rows of text, item, first and end word: an item found lies within one of them."""
        for place, k, offset in self.index.hits(words) if self.index and len(words.hashes) else ():
            doc = np.searchsorted(words.first, place, "right") - 1
            begin = place - offset
            first = np.maximum(begin - self.allowed[k], words.first[doc])
            end = np.minimum(begin + self.sizes[k] + self.allowed[k], words.first[doc + 1])
            rows = np.unique(np.stack([doc, k, first, end], 1), axis=0)
            _, k, first, end = rows.T
            shared = holds(self.members, mix(words.hashes[spread(first, end - first)] ^ np.repeat(mix(k.astype(U)), end - first)))
            enough = np.add.reduceat(shared, np.cumsum(end - first) - (end - first), dtype=np.int64) >= self.sizes[k] - self.allowed[k]
            yield rows[enough]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """For each text and item in it: text's place, item's id, distance, first word, number of words."""
        words = Words(texts, lower=True)
        stretches: dict[tuple[int, int], list[list[int]]] = {}
        for doc, k, first, end in np.unique(np.concatenate([np.zeros((0, 4), np.int64), *self.candidates(words)]), axis=0).tolist():
            known = stretches.setdefault((doc, k), [])
            if known and first <= known[-1][1]:
                known[-1][1] = max(end, known[-1][1])
            else:
                known.append([first, end])
        for (doc, k), known in stretches.items():
            item, best = self.hashes[self.first[k]: self.first[k] + self.sizes[k]], None
            for first, end in known:
                distance, a, b = best_match(item, words.hashes[first:end])
                if distance <= self.allowed[k] and (best is None or distance < best[0]):
                    best = distance, int(first - words.first[doc]) + a, b - a
            if best:
                yield doc, self.ids[k], *best


def benchmark_blocks(benchmark: DataFrame, block_items: int) -> Iterator[list[tuple[int, bytes]]]:
    """The items in blocks of about ``block_items`` or 32 MB, the most that is sent to every task at once."""
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    items, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-items // block_items), -(-size // BLOCK_BYTES))
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r["item_id"], bytes(r["text"])) for r in part.orderBy("item_id", "text").collect()]


def walks_wanted(recall: float, most_edits: float) -> int:
    if not 0 <= most_edits < 1 or not 0 < recall <= 1:
        raise ValueError("most_edits must be at least 0 and below 1, recall above 0 and at most 1")
    return 0 if recall == 1 else walks_for(recall, most_edits)


def find_leaks(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS, recall: float = RECALL,
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Benchmark items (item_id, text) that occur in texts of ``docs`` (doc_id, text).

    An item occurs where a stretch of the text can be turned into it by changing, adding or
    removing at most ``most_edits`` of its words. Letters A-Z match in either case. Unchanged
    items are always found; of those with as many edits as allowed, a share ``recall`` at
    least. A recall of 1 changes to a search by unchanged pieces, which finds all. Items of
    fewer than ``1 / most_edits`` words must occur unchanged; leave out items that are too
    short to prove anything. Items without words and null texts are found nowhere. Other
    columns are ignored. Without items or texts the result is empty.

    Returns a row per row of ``docs`` and item: ``doc_id, item_id, distance`` in words, and the
    ``first_word`` (from 0) and ``n_words`` of the best stretch, the first of equally good ones.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    walks = walks_wanted(recall, most_edits)
    for items in benchmark_blocks(benchmark, block_items):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = Finder(items, most_edits, walks)
            for (ids,), bodies in chunks(batches):
                rows = [(ids[doc], *rest) for doc, *rest in finder.search(bodies)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "item_id", "distance", "first_word", "n_words"])

        found = found.unionByName(texts.mapInArrow(run, SCHEMA))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS, recall: float = RECALL,
                block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds no benchmark item, with all their columns."""
    walks = walks_wanted(recall, most_edits)
    for items in benchmark_blocks(benchmark, block_items):
        finders: list[Finder] = []

        @F.pandas_udf("boolean")
        def leaked(texts, items=items, finders=finders):
            import pandas as pd

            if not finders:
                finders.append(Finder(items, most_edits, walks))
            batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(list(texts), pa.binary())], names=["row", "text"])
            hits = {rows[doc] for (rows,), bodies in chunks(iter([batch])) for doc, *_ in finders[0].search(bodies)}
            return pd.Series([i in hits for i in range(len(texts))])

        docs = docs.where(~leaked(F.coalesce("text", F.lit("")).cast("binary")))
    return docs
