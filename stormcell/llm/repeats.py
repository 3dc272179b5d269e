"""Long passages that repeat across documents, found through fixed-block anchors.

A passage counts as repeated when 13 words in a row also start in a document with a
smaller id. Any 13 words hold a whole block of 7 words that starts at a multiple of 7 in
its own document. So those non-overlapping blocks are the index, and every rolling window
of 7 words probes it. Around the hits, runs are extended to full windows of 13 words,
which are compared across documents to find the smallest id that has each.

Documents are dealt to groups. A group sends each distinct key once, whatever number of
its documents hold it, so a passage that very many documents share is one small entry per
group. Replies name keys, not places; the group finds the places again in its own texts.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.scratch import partitions
from stormcell.llm.words import CHUNK_BYTES, Words

WINDOW = 13
ENTRY = "bucket int, part int, keys binary, ids binary"
REPLY = "part int, keys binary"
OUT = "doc_id long, n_words long, n_removed long, kept_sha256 string"
U = np.uint64


def block_size(window: int) -> int:
    """The longest block that every window holds whole, wherever blocks are cut."""
    return (window + 1) // 2


class Group:
    """The documents of one group: word windows, and the document and place of each."""

    def __init__(self, table: pa.Table, sizes: tuple[int, ...]):
        self.ids = table.column("doc_id").to_pylist()
        self.texts = table.column("text").combine_chunks()
        found: list[list[np.ndarray]] = [[] for _ in range(2 * len(sizes) + 1)]
        lengths = pc.binary_length(self.texts).to_numpy(zero_copy_only=False).astype(np.int64)
        chunk = np.cumsum(lengths) // CHUNK_BYTES
        for part in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(chunk)) + 1):
            words = Words([self.texts[i].as_py() for i in part.tolist()])
            found[0].append(np.diff(words.first))
            for k, size in enumerate(sizes):
                keys, whole = words.windows(size)
                found[2 * k + 1].append(keys)
                found[2 * k + 2].append(whole)
        joined = [np.concatenate(f) for f in found]
        self.n_words = joined[0]
        self.first = np.concatenate([[0], np.cumsum(self.n_words)])
        self.doc = np.repeat(np.arange(len(self.ids)), self.n_words)
        named = np.array([i is not None for i in self.ids], bool)[self.doc]
        #: Keys by window size, and where a window lies whole in a document that has an id.
        self.keys = {size: (joined[2 * k + 1], joined[2 * k + 2] & named) for k, size in enumerate(sizes)}
        self.id_of_word = np.array([i or 0 for i in self.ids], np.int64)[self.doc]

    def least_ids(self, size: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys at ``places``, the smallest document id of each, and each place's key's number."""
        keys, where = np.unique(self.keys[size][0][places], return_inverse=True)
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, where, self.id_of_word[places])
        return keys, least, where


def received(table: pa.Table, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("keys").to_pylist()), kind)


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts keys of a bucket together, the buckets present and where each starts."""
    bucket = ((keys >> U(32)) % U(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    return order, present, starts


def rows(schema: dict[str, pa.DataType], values: list[tuple]) -> pa.Table:
    columns = list(zip(*values)) or [[]] * len(schema)
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.values())], names=list(schema))


def entries(keys: np.ndarray, part: int, buckets: int, pack, ids: np.ndarray | None = None) -> pa.Table:
    order, present, starts = by_bucket(keys, buckets)
    cuts = [*starts.tolist(), len(keys)]
    out = []
    for bucket, a, b in zip(present.tolist(), cuts, cuts[1:]):
        own = order[a:b]
        out.append((bucket, part, pack(own), None if ids is None else ids[own].tobytes()))
    return rows({"bucket": pa.int32(), "part": pa.int32(), "keys": pa.binary(), "ids": pa.binary()}, out)


def short_keys(keys: np.ndarray) -> np.ndarray:
    """31 bits of each key; with the bucket they tell blocks apart well enough to choose candidates."""
    return (keys & U(0x7FFFFFFF)).astype(np.uint32)


def replies(parts: np.ndarray, keys: np.ndarray) -> pa.Table:
    order = np.argsort(parts, kind="stable")
    present, starts = np.unique(parts[order], return_index=True)
    cuts = [*starts.tolist(), len(parts)]
    return rows({"part": pa.int32(), "keys": pa.binary()},
                [(p, keys[order[a:b]].tobytes()) for p, a, b in zip(present.tolist(), cuts, cuts[1:])])


def unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All keys sent to a bucket, and the group each came from."""
    sent = table.column("keys").to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(sent), kind), np.repeat(table.column("part").to_numpy(), [len(s) // size for s in sent])


def remove_repeats(docs: DataFrame, window: int = WINDOW, groups: int | None = None) -> DataFrame:
    """Remove words that are part of a passage which a document with a smaller id has too.

    Words are runs of characters other than ASCII white space, compared as they are. Every
    word covered by a ``window`` of words that also starts in a document with a smaller id
    goes. Windows are judged on the input, not on what is left of it. Null texts have no
    words. A document without an id neither loses words nor counts as an earlier one; rows
    that share an id count as one document. Other columns are ignored.

    ``groups`` is how many groups documents are dealt to; by default two for every shuffle
    partition. Returns ``doc_id, n_words, n_removed, kept_sha256``, the digest of the kept
    words joined by one space.
    """
    groups = groups or 2 * partitions(docs.sparkSession)
    block = block_size(window)

    def anchors(table: pa.Table) -> pa.Table:
        """Each distinct block-sized window once; the lowest bit tells if it is an index block here."""
        group = Group(table, (block,))
        keys, whole = group.keys[block]
        places = np.flatnonzero(whole)
        own, where = np.unique(keys[places], return_inverse=True)
        indexed = np.zeros(len(own), np.uint32)
        indexed[where[(places - group.first[group.doc[places]]) % block == 0]] = 1
        sent = short_keys(own) << np.uint32(1) | indexed
        return entries(own, table.column("part")[0].as_py(), groups, lambda at: sent[at].tobytes())

    def match(table: pa.Table) -> pa.Table:
        """Keys that several groups hold and that are an index block in one of them."""
        sent, part = unpack(table, np.uint32)
        key, where, count = np.unique(sent >> np.uint32(1), return_inverse=True, return_counts=True)
        hit = np.zeros(len(key), bool)
        hit[where[(sent & np.uint32(1)) == 1]] = True
        chosen = (hit & (count > 1))[where]
        bucket = np.full(chosen.sum(), table.column("bucket")[0].as_py(), np.uint64)
        return replies(part[chosen], bucket << U(32) | (sent[chosen] >> np.uint32(1)).astype(U))

    def extend(docs_table: pa.Table, reply: pa.Table) -> pa.Table:
        """Full windows around hits, each with the smallest id that has it in this group."""
        if not docs_table.num_rows:
            return entries(np.zeros(0, U), 0, groups, bytes)
        group = Group(docs_table, (block, window))
        keys, whole = group.keys[block]
        tagged = ((keys >> U(32)) % U(groups)) << U(32) | short_keys(keys).astype(U)
        hit = np.isin(tagged, received(reply, U)) & whole
        # Within the group, a block that two documents share is a hit as well.
        places = np.flatnonzero(whole)
        own, least, where = group.least_ids(block, places)
        shared = np.zeros(len(own), bool)
        shared[where[group.id_of_word[places] != least[where]]] = True
        hit[places[shared[where]]] = True
        seen = np.concatenate([[0], np.cumsum(hit)])
        at = np.arange(len(keys))
        near = seen[np.minimum(at + window - block + 1, len(keys))] > seen[at]
        own, least, _ = group.least_ids(window, np.flatnonzero(group.keys[window][1] & near))
        return entries(own, docs_table.column("part")[0].as_py(), groups, lambda at: own[at].tobytes(), least)

    def owners(table: pa.Table) -> pa.Table:
        """For each group, the windows that another group has in a document with a smaller id."""
        key, part = unpack(table, U)
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
        distinct, where = np.unique(key, return_inverse=True)
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, where, ids)
        later = ids > least[where]
        return replies(part[later], key[later])

    def remove(docs_table: pa.Table, reply: pa.Table) -> pa.Table:
        types = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}
        if not docs_table.num_rows:
            return rows(types, [])
        group = Group(docs_table, (window,))
        places = np.flatnonzero(group.keys[window][1])
        own, least, where = group.least_ids(window, places)
        elsewhere = np.isin(own, received(reply, U))
        starts = places[elsewhere[where] | (group.id_of_word[places] > least[where])]
        change = np.zeros(len(group.doc) + window + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        gone = np.cumsum(change)[: len(group.doc)] > 0
        out = []
        for i, (doc_id, text) in enumerate(zip(group.ids, group.texts)):
            words, lost = text.as_py().split(), gone[group.first[i]: group.first[i + 1]]
            if lost.any():
                words = [w for w, x in zip(words, lost.tolist()) if not x]
            out.append((doc_id, len(lost), int(lost.sum()), sha256(b" ".join(words)).hexdigest()))
        return rows(types, out)

    body = F.coalesce("text", F.lit("")).cast("binary")
    # Rows without an id are spread by their text.
    part = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), body)), F.lit(groups)).cast("int")
    dealt = docs.select(part.alias("part"), "doc_id", body.alias("text")).groupBy("part")  # all three uses share one shuffle
    hits = dealt.applyInArrow(anchors, ENTRY).groupBy("bucket").applyInArrow(match, REPLY)
    windows = dealt.cogroup(hits.groupBy("part")).applyInArrow(extend, ENTRY)
    repeated = windows.groupBy("bucket").applyInArrow(owners, REPLY)
    return dealt.cogroup(repeated.groupBy("part")).applyInArrow(remove, OUT)
