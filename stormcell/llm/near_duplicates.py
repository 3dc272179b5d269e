"""Near duplicates: documents whose sets of 5-word shingles overlap by three quarters.

1. Every text becomes a set of shingle hashes. Equal sets are one class from here on.
2. Classes meet in tiles: classes that agree in four minimum hashes share one, and each has
   36 such tiles, so two classes at the threshold miss each other with a chance of one in a
   million. In a tile, only neighbours in size can be similar. Each class brings a small
   bitmap with a bit for every shingle's hash. Bits that one bitmap has and the other lacks
   are shingles not shared, which bounds the overlap from above without the sets.
3. Pairs within the bound join classes to clusters. A cluster's sets are brought together and
   intersected exactly as sorted arrays, band by band of set size if it is large.

Members that are already joined to a component are not compared again, so a group of very
many near copies costs about one comparison each, and no list of all its pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.components import connected_components
from stormcell.llm.lookup import split_by_key
from stormcell.llm.scratch import keep, partitions
from stormcell.llm.words import Words, chunks, mix

SHINGLE = 5
PERCENT = 75
TILES = 36
AGREEING = 4
BITS = 512
#: Tiles with more classes are joined without looking at bitmaps; larger clusters are cut into blocks.
LARGE_TILE = 50_000
LARGE_CLUSTER = 5_000
SET_SCHEMA = "doc_id long, text_hash long, n_shingles long, set_key binary, tiles array<long>, bitmap binary"
U = np.uint64


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text of fewer than five words has one shingle."""
    words = Words(texts, lower=True)
    keys, _ = words.windows(SHINGLE)
    out = []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(keys[a: b - SHINGLE + 1]))
        else:
            out.append(np.array([xxhash.xxh3_64_intdigest(words.hashes[a:b].tobytes())] * (b > a), U))
    return out


def bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITS, np.uint8)
    bits[(shingles % U(BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def tiles_of(sets: list[np.ndarray], tiles: int, agreeing: int) -> np.ndarray:
    """Tile keys of each non-empty set, from the smallest values under ``tiles * agreeing`` hash functions."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), tiles), np.int64)
    for t in range(tiles):
        key = np.full(len(sets), t, U)
        for k in range(agreeing):
            key = mix(key ^ np.minimum.reduceat(mix_once(shingles, t * agreeing + k), starts), 3)
        out[:, t] = key.view(np.int64)
    return out


def mix_once(x: np.ndarray, seed: int) -> np.ndarray:
    """A cheap hash function for values that are already well mixed."""
    a, b = (int(v) for v in mix(np.array([2 * seed + 1, 2 * seed + 2], U), 11))
    return (x ^ U(b)) * U(a | 1)


def may_be_similar(n: np.ndarray, bits: np.ndarray, one: int | np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can reach the threshold, by their sizes and bitmaps."""
    ours, theirs = bits[one], bits[others]
    most = np.minimum(n[one] - np.bitwise_count(ours & ~theirs).sum(-1, dtype=np.int64), n[others] - np.bitwise_count(theirs & ~ours).sum(-1, dtype=np.int64))
    return (100 + percent) * most >= percent * (n[one] + n[others])


def spanning_links(members: np.ndarray, linked) -> list[tuple[int, int]]:
    """Links that join every component among ``members``; ``linked(one, others)`` tells which are linked to one."""
    links, left = [], members
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            one = reached.pop()
            yes = linked(one, left)
            reached += left[yes].tolist()
            links += [(one, int(o)) for o in left[yes]]
            left = left[~yes]
    return links


def link_table(pairs: np.ndarray) -> pa.Table:
    pairs = np.unique(pairs.reshape(-1, 2), axis=0)
    return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = PERCENT, tiles: int = TILES, agreeing: int = AGREEING) -> DataFrame:
    """Link documents of ``docs`` (doc_id, text) whose shingle sets are similar, and number the components.

    Letters A-Z are lower-cased; words are runs of characters other than ASCII white space.
    A set holds the distinct runs of five words; a shorter text's only shingle is its whole
    sequence of words. Two documents link when their shared shingles are at least ``percent``
    of all they have. Texts without words (or null) are linked with nothing. Null ids take
    part; a component's number is its smallest id that is not null. Other columns are ignored.

    Returns a row per row of ``docs``: ``doc_id, n_shingles, component_id``, then ``text_hash``
    (Spark's xxhash64 of the text, null as empty) and ``representative``, which is true for
    one row of each component, one with its smallest id, and for every text without words.
    """
    groups = 2 * partitions(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    source = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, hashes), texts in chunks(batches):
            sets = shingle_sets(texts)
            full = [s for s in sets if len(s)]
            keys = iter(tiles_of(full, tiles, agreeing).tolist() if full else [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())), pa.array(map(bitmap, sets), pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "tiles", "bitmap"])

    rows = keep(source.mapInArrow(describe, SET_SCHEMA).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    classes = keep(rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id")), "set-classes")
    first = rows.join(classes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    placed = first.select("node", F.explode("tiles").alias("tile"))
    shared = keep(placed.groupBy("tile").agg(F.count("*").alias("members"), F.min("node").alias("head")).where("members > 1"), "tiles")
    met = keep(placed.join(shared, "tile"), "tile-members")

    def bound(table: pa.Table) -> pa.Table:
        """Links between classes of a tile that the bitmaps do not rule out."""
        order = np.argsort(table.column("tile").to_numpy(), kind="stable")
        tile, node, n = (table.column(c).to_numpy()[order] for c in ("tile", "node", "n_shingles"))
        bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(-1, BITS // 64)[order]
        starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(tile)]]))
        heads, all_rows = np.repeat(starts, sizes), np.arange(len(tile))
        good = may_be_similar(n, bits, heads, all_rows, percent)
        found = [np.stack([node[heads[good]], node[good]], 1)]
        # Where the head is similar to all others nothing is left to compare.
        rest = np.flatnonzero(np.add.reduceat(~good, starts))
        for a, size in zip(starts[rest].tolist(), sizes[rest].tolist()):
            if size > 2:
                links = spanning_links(np.arange(a, a + size), lambda one, others: may_be_similar(n, bits, one, others, percent))
                found.append(node[np.array(links, np.int64).reshape(-1, 2)])
        return link_table(np.concatenate(found))

    with_bits = (met.where(F.col("members") <= LARGE_TILE).join(first.select("node", "n_shingles", "bitmap"), "node")
                 .select(F.pmod("tile", F.lit(groups)).alias("group"), "tile", "node", "n_shingles", "bitmap"))
    possible = (with_bits.groupBy("group").applyInArrow(bound, "a long, b long")
                .union(met.where(F.col("members") > LARGE_TILE).select("head", "node")))
    clusters = keep(connected_components(possible).withColumnRenamed("root", "cluster"), "clusters")

    def intersect(table: pa.Table) -> pa.Table:
        """Exact links within each cluster of a group."""
        cluster, node = table.column("cluster").to_numpy(), table.column("node").to_numpy()
        texts = table.column("text").to_pylist()
        found = [np.zeros((0, 2), np.int64)]
        order = np.argsort(cluster, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            sets = [s for i in members.tolist() for s in shingle_sets([texts[i]])]
            n = np.array([len(s) for s in sets], np.int64)
            bits = np.frombuffer(b"".join(map(bitmap, sets)), np.uint64).reshape(-1, BITS // 64)

            def linked(one: int, others: np.ndarray) -> np.ndarray:
                yes = may_be_similar(n, bits, one, others, percent)
                for k in np.flatnonzero(yes).tolist():
                    both = np.concatenate([sets[one], sets[others[k]]])
                    both.sort(kind="stable")  # two sorted runs are merged
                    common = int((both[1:] == both[:-1]).sum())
                    yes[k] = 100 * common >= percent * (len(both) - common)
                return yes

            links = spanning_links(np.arange(len(members)), linked)
            found.append(node[members[np.array(links, np.int64).reshape(-1, 2)]])
        return link_table(np.concatenate(found))

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    members = keep(clusters.join(sizes, "cluster").join(first.select("node", "doc_id", "text_hash", "n_shingles"), "node"), "cluster-members")
    # Sets can only be similar within a band of sizes or to the next one. A large cluster's
    # bands are tiles, and a tile's blocks meet two at a time.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / np.log(100 / percent)).cast("long")
    blocks = F.ceil(F.col("size") / LARGE_CLUSTER).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    small = members.where(F.col("size") <= LARGE_CLUSTER).withColumn("group", F.pmod(F.xxhash64("cluster"), F.lit(groups)))
    large = (members.where(F.col("size") > LARGE_CLUSTER).withColumn("band", F.explode(F.array(band, band + 1)))
             .withColumns({"block": block, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
             .withColumn("group", F.xxhash64("cluster", "band", F.least("block", "other"), F.greatest("block", "other"))))
    columns = ["group", "cluster", "node", "doc_id", "text_hash"]
    wanted = small.select(columns).union(large.select(columns))
    texts, _ = split_by_key(source, "text_hash", members)
    same = (texts["text_hash"] == wanted["text_hash"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"])
    brought = texts.join(wanted, same).select("group", "cluster", "node", "text").dropDuplicates(["group", "node"])
    links = brought.groupBy("group").applyInArrow(intersect, "a long, b long")
    roots = connected_components(links)

    named = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = named.groupBy("root").agg(F.min("least_id").alias("component_id"), F.min(F.struct(F.col("least_id").isNull(), "least_id", "node")).alias("best"))
    labels = keep(named.join(components, "root").select("set_key", "component_id", (F.col("best.node") == F.col("node")).alias("chosen")), "components")
    # Of the chosen class, the first row with its smallest id stands for the component.
    out = rows.select("row", "doc_id", "text_hash", "n_shingles", "set_key").join(labels, "set_key", "left")
    stands = (out.where("chosen").groupBy("set_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best"))
              .select(F.col("best.row").alias("row"), F.lit(True).alias("stands")))
    return (out.join(stands, "row", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    "text_hash", (F.coalesce("stands", F.lit(False)) | (F.col("n_shingles") == 0)).alias("representative")))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of another; one of each component stays.

    Rows with the same id and the same text are alike: if one stays, all do.
    """
    found = near_duplicates(docs, percent)
    key = ["doc_id", "text_hash"]
    gone = keep(found.groupBy(key).agg(F.max("representative").alias("stays")).where("NOT stays")
                .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("hash")), "near-copies")
    # The whole row travels as one column, so none of its names can clash with those used here.
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    suspects, rest = split_by_key(packed, "hash", gone)
    same = (suspects["hash"] == gone["hash"]) & suspects["doc.doc_id"].eqNullSafe(gone["gone_id"])
    return suspects.join(gone, same, "left_anti").select("doc").union(rest.select("doc")).select("doc.*")
