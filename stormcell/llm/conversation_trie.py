"""The trie of shared conversation openings, with sums over its subtrees.

Every opening (the first ``d`` turns of a conversation) is known by a 128-bit digest, so the
distinct digests are the nodes. Sums over subtrees are made in shards of whole conversations:
a shard gives each of its digests a slot through a minimal perfect hash, scatters the values
into flat arrays by slot and adds them up through an array of parent slots, deepest nodes
first. Each node's value enters in one shard only, so a node's sum is that of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.llm.scratch import keep
from stormcell.llm.words import mix

#: Turns that a shard has on average, and that one conversation brings to a shard at most.
SHARD_TURNS = 500_000
SEGMENT_TURNS = 100_000
#: A run of conversation ids that is joined to one piece of text before hashing.
ID_BLOCK = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["high", "low"]
U = np.uint64


class SlotTable:
    """Slots 0 to n - 1 for ``n`` distinct digests (rows of two 64-bit numbers), without gaps.

    In each round the digests left are hashed into twice as many places. Those alone in theirs
    get it, the others go on to the next round. A slot is the number of taken places before it.
    """

    def __init__(self, digests: np.ndarray):
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = digests, 0
        while len(left):
            place = self.places(left, len(self.rounds), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.rounds.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.digests = np.zeros_like(digests)
        self.digests[self.find(digests)] = digests

    @staticmethod
    def places(digests: np.ndarray, seed: int, size: int) -> np.ndarray:
        return ((mix(digests[:, 0], 2 * seed + 1) ^ mix(digests[:, 1], 2 * seed + 2)) % U(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot each digest would have; digests that are not in the table get any slot or -1."""
        slots, left = np.full(len(digests), -1), np.arange(len(digests))
        for seed, (alone, before) in enumerate(self.rounds):
            place = self.places(digests[left], seed, len(alone))
            slots[left[alone[place]]] = before[place[alone[place]]]
            left = left[~alone[place]]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1. The digest kept in the slot must be the same."""
        found = self.find(digests)
        if len(self.digests):
            found[(self.digests[found] != digests).any(1)] = -1
        return found


def subtree_sums(digests: np.ndarray, parents: np.ndarray, depths: np.ndarray, owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``digests`` and the sum of ``values`` over each one's subtree.

    ``parents`` and ``depths`` belong to ``digests``, and each row of ``values`` to a digest in ``owners``.
    """
    nodes, first = np.unique(digests, axis=0, return_index=True)
    table = SlotTable(nodes)
    slots = table.slots(nodes)
    parent, depth = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
    parent[slots], depth[slots] = table.slots(parents[first]), depths[first]
    total = np.zeros((len(nodes), values.shape[1]), np.int64)
    np.add.at(total, table.slots(owners), values)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parent[level] >= 0]
        np.add.at(total, parent[inner], total[inner])
    return table.digests, total


def openings(turns: DataFrame) -> DataFrame:
    """Per turn its ``depth`` (from 1), the digest of the opening that ends with it and that of the one before,
    its text's words, and whether it is the ``last`` of its conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = (turns.where("conv_id IS NOT NULL")
            .select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    numbered = said.select("conv_id", "a", "b", "words", F.row_number().over(order).cast("long").alias("depth"), F.lead("a").over(order).isNull().alias("last"))
    # An opening's digest combines hashes of its turns and their places, so that it is found in one running pass.
    marked = numbered.withColumns({"own_high": F.xxhash64("depth", "a", "b"), "own_low": F.xxhash64("b", "a", "depth")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.withColumns({"high": F.bit_xor("own_high").over(so_far), "low": F.bit_xor("own_low").over(so_far)})
            .select("conv_id", "depth", *NODE, F.col("high").bitwiseXOR(F.col("own_high")).alias("parent_high"),
                    F.col("low").bitwiseXOR(F.col("own_low")).alias("parent_low"), "words", "last"))


def sum_subtrees(paths: DataFrame, values: DataFrame, names: list[str], shard_turns: int, segment_turns: int) -> DataFrame:
    """Per node the sums of ``names`` over its subtree.

    ``values`` has a row per node, placed in the conversation ``conv_id`` at ``depth``. Very long
    conversations are cut into segments, and each segment gets what the later ones hold in sum.
    """
    shards = max(1, -(-paths.count() // shard_turns))
    segment = F.floor((F.col("depth") - 1) / segment_turns)
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    held = values.groupBy("conv_id", segment.alias("segment")).agg(*(F.sum(n).alias(n) for n in names))
    ends = paths.where(F.col("depth") % segment_turns == 0).select("conv_id", *NODE, "depth", segment.alias("segment"))
    # A segment without values of its own still has to pass on what follows it.
    held = ends.select("conv_id", "segment").join(held, ["conv_id", "segment"], "full").fillna(0)
    carried = (held.select("conv_id", "segment", *(F.sum(n).over(later).alias(n) for n in names)).where(F.col(names[0]).isNotNull())
               .join(ends, ["conv_id", "segment"]).select("conv_id", "depth", *NODE, *names))
    shard = F.pmod(F.xxhash64("conv_id", segment), F.lit(shards)).alias("shard")
    # A segment's first turn has no parent in its shard: what it holds is carried over already.
    inside = (F.col("depth") - 1) % segment_turns != 0
    left = paths.select(shard, *NODE, *(F.when(inside, F.col(c)).otherwise(0).alias(c) for c in ("parent_high", "parent_low")), "depth")
    right = values.select("conv_id", "depth", *NODE, *names).union(carried).select(shard, *NODE, *names)

    def run(rows: pa.Table, owned: pa.Table) -> pa.Table:
        def columns(table: pa.Table, *wanted: str) -> np.ndarray:
            return np.stack([table.column(c).to_numpy() for c in wanted], 1)

        digests, total = subtree_sums(columns(rows, *NODE).view(U), columns(rows, "parent_high", "parent_low").view(U), rows.column("depth").to_numpy(),
                                      columns(owned, *NODE).view(U), columns(owned, *names))
        some = total.any(1)
        return pa.table([pa.array(c) for c in (*digests[some].view(np.int64).T, *total[some].T)], names=[*NODE, *names])

    schema = ", ".join(f"{c} long" for c in (*NODE, *names))
    sums = left.groupBy("shard").cogroup(right.groupBy("shard")).applyInArrow(run, schema)
    return sums.groupBy(*NODE).agg(*(F.sum(n).alias(n) for n in names))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS,
                      segment_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    A conversation's turns are ordered by ``turn``, null first; equal ones by a hash of their role
    and text, and repeated rows are repeated turns. Null roles and texts are empty. Rows without
    ``conv_id`` are left out, other columns ignored. ``conversations`` (conv_id) adds conversations
    that may have no turns; they end at the root. Without any conversation both results are empty.

    Nodes: ``high, low`` (the digest; 0, 0 is the root), ``conv_id`` (its smallest member), ``depth,
    parent_conv_id, n_convs`` (its members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree, itself included) and ``saved_tokens``: the words that need not be processed again if
    every opening of the subtree is processed once. Ends: ``high, low, conv_id``.
    """
    paths = keep(openings(turns), "openings")
    ids = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(zero.alias("high"), zero.alias("low"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("parent_high"), zero.alias("parent_low"), zero.alias("words")))
    inner = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                     *(F.min(c).alias(c) for c in ("parent_high", "parent_low", "words")))
    found = keep(inner.union(root.select(inner.columns)), "trie-nodes")
    children = found.where("depth > 0").groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children"))
    nodes = keep(found.join(children, NODE, "left").fillna(0, ["n_children"])
                 .withColumns({"saved_tokens": (F.col("n_convs") - 1) * F.col("words"), "n_leaves": (F.col("n_children") == 0).cast("long")}), "trie-values")
    names = ["saved_tokens", "n_leaves"]
    below = sum_subtrees(paths, nodes.where("depth > 0"), names, shard_turns, segment_turns)
    # The root's sums are those of all nodes.
    everything = nodes.agg(*(F.sum(n).alias(n) for n in names)).select(zero.alias("high"), zero.alias("low"), *names)
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    trie = (nodes.drop(*names).join(below.union(everything), NODE, "left").fillna(0, names).join(parents, ["parent_high", "parent_low"])
            .select(*NODE, "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"))
    ends = paths.where("last").select(*NODE, "conv_id")
    if conversations is not None:
        silent = ids.join(paths.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
        ends = ends.union(silent.select(zero.alias("high"), zero.alias("low"), "conv_id"))
    return trie, ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """Per node of ``ends`` the SHA-256 of its conversation ids in ascending order, joined by commas.

    The ids are joined in blocks, which are then hashed one after another, so no task holds a long list.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    blocks = (ends.groupBy(*NODE, block.alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select(*NODE, "block", F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            high, low, digests = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digests, pa.string())], names=[*NODE, "ends_sha256"])

        node, digest, done = None, None, []
        for part in batches:
            for high, low, ids in zip(*(part.column(c).to_pylist() for c in (*NODE, "ids"))):
                if node == (high, low):
                    digest.update(b"," + ids)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), sha256(ids)
            if done:
                yield batch(done)
                done = []
        if node:
            yield batch([(*node, digest.hexdigest())])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(run, "high long, low long, ends_sha256 string")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_trie`` with ``ends_sha256``, a digest of the conversations that end at each (``id_list_digests``)."""
    nodes, ends = conversation_trie(turns, conversations)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return nodes.join(id_list_digests(ends), NODE, "left").select(*nodes.columns[2:], digest)
