"""Packing token sequences into windows of several context sizes.

A document's ids are cut into full windows of the largest size; what is left over is
routed to the smallest tier that holds it. Each tier's windows start with its own
longest pieces, and gaps are filled with pieces of shorter tiers, the last one cut to
fit, so every window is full. Sequences are dealt to step groups of equal token counts.
Each task packs its own documents in blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.tokens import encoder, tokenizer_file

TIERS = (1024, 512, 256, 128)
END = b"\0\0\0\0"
BLOCK_TOKENS = 4_000_000
STEP_TOKENS = 64 * 1024
COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group")
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context long, step_group long"

Piece = tuple[int, int, int]  # length, document's place in the block, first id


def pack_pieces(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows that are exactly full, each of one tier's size, and the pieces left over.

    ``pieces`` are shorter than the largest tier. What is left over is shorter than the
    largest tier in total.
    """
    pool = sorted(pieces)
    left = sum(p[0] for p in pool)
    full = []
    while pool and left >= tiers[0]:
        piece = pool.pop()
        size = min(t for t in tiers if t >= piece[0])
        window, gap = [piece], size - piece[0]
        while gap:
            at = bisect_right(pool, (gap, float("inf"), 0))
            if at:
                piece = pool.pop(at - 1)
            else:  # every piece is longer than the gap: cut the shortest
                length, doc, start = pool.pop(0)
                piece, rest = (gap, doc, start), (length - gap, doc, start + gap)
                pool.insert(bisect_right(pool, rest), rest)
            window.append(piece)
            gap -= piece[0]
        left -= size
        full.append(window)
    return full, pool


def split_tail(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut the last pieces into windows whose sizes are powers of two, longest first."""
    windows, left = [], sum(p[0] for p in pieces)
    todo = pieces[::-1]
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        windows.append([])
        while gap:
            length, doc, start = todo.pop()
            used = min(length, gap)
            windows[-1].append((used, doc, start))
            if length > used:
                todo.append((length - used, doc, start + used))
            gap -= used
    return windows


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Deal sequences to groups of nearly equal token counts: the longest to the emptiest."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, g = groups[0]
        out[i] = g
        heapq.heapreplace(groups, (load + sizes[i], g))
    return out


class Packer:
    """Packs the documents of one task, block by block; leftovers pass to the next block."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = tiers, step_tokens
        self.next_sequence = self.next_step = first_id
        self.docs: list[tuple[int | None, bytes]] = []
        self.tail: list[Piece] = []
        self.tokens = self.fresh = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, ids))
        self.tokens += len(ids) // 4

    def flush(self, last: bool) -> pa.RecordBatch:
        top, windows, rest = self.tiers[0], [], self.tail
        for i, (_, ids) in enumerate(self.docs[self.fresh:], self.fresh):
            n = len(ids) // 4
            windows += [[(top, i, start)] for start in range(0, n - top + 1, top)]
            if n % top:
                rest.append((n % top, i, n - n % top))
        full, rest = pack_pieces(rest, self.tiers)
        windows += full
        if last:
            windows, rest = windows + split_tail(rest), []
        sizes = [sum(p[0] for p in w) for w in windows]
        rows = []
        for window, size, group in zip(windows, sizes, step_groups(sizes, self.step_tokens)):
            offset = 0
            for length, i, start in window:
                doc_id, ids = self.docs[i]
                rows.append((doc_id, start, length, crc32(memoryview(ids)[4 * start: 4 * (start + length)]), len(ids) // 4,
                             self.next_sequence, offset, size, self.next_step + group))
                offset += length
            self.next_sequence += 1
        self.next_step = max((r[-1] for r in rows), default=self.next_step - 1) + 1
        kept = sorted({i for _, i, _ in rest})
        place = {i: k for k, i in enumerate(kept)}
        self.docs = [self.docs[i] for i in kept]
        self.tail = [(length, place[i], start) for length, i, start in rest]
        self.fresh, self.tokens = len(kept), 0
        columns = list(zip(*rows)) or [[]] * len(COLUMNS)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COLUMNS))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences without padding.

    ``tiers`` are powers of two, longest first. A document's ids end with id 0. A null
    text is an empty one, which still has its end id; null and repeated ids are packed
    like others. Other columns are ignored. Only a task's last few sequences are shorter
    than the smallest tier; their lengths are powers of two as well.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``, then the sequence's length ``context`` and its ``step_group``.
    """
    path = tokenizer or tokenizer_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py()) + END)
                if packer.tokens >= block_tokens:
                    yield packer.flush(last=False)
        yield packer.flush(last=True)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, SCHEMA)
