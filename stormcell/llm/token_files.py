"""Token ids in binary shards whose documents can be read one by one.

A shard is a row of independent zstandard frames and ends with a seek table in the
public seekable format: a skippable frame with each frame's compressed size, size and
checksum (the low 32 bits of its XXH64), then the number of frames and a magic number.
A frame holds a few whole documents: their number, ids, token counts and token ids. Before
the seek table, another skippable frame has the first and last document id of every frame. Documents
are in ascending order, so a reader of some of them decompresses only the frames they are in.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormcell.llm.scratch import keep, new_folder
from stormcell.llm.tokens import encoder, tokenizer_file

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ID_FRAME = 0x184D2A50  # also skippable
HAS_CHECKSUMS = 0x80
FRAME_BYTES = 1 << 20
END = b"\0\0\0\0"
NO_ID = -(1 << 63)  # stands for a null document id

Document = tuple[int | None, bytes]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Hadoop's names for S3 mean the same store."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


class ShardWriter:
    """Writes documents to an open binary file, in the order in which they are added."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES, level: int = 3):
        import zstandard

        self.out, self.frame_bytes = out, frame_bytes
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.frames: list[tuple[int, int, int]] = []
        self.spans: list[tuple[int, int]] = []
        self.docs: list[Document] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, ids))
        self.waiting += len(ids)
        if self.waiting >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        import xxhash

        names = np.array([NO_ID if d is None else d for d, _ in self.docs], "<i8")
        self.spans.append((int(names[0]), int(names[-1])))
        counts = np.array([len(ids) // 4 for _, ids in self.docs], "<u4").tobytes()
        body = b"".join([struct.pack("<I", len(self.docs)), names.tobytes(), counts, *(ids for _, ids in self.docs)])
        packed = self.compress(body)
        self.out.write(packed)
        self.frames.append((len(packed), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))
        self.docs, self.waiting = [], 0

    def close(self) -> None:
        if self.docs:
            self.end_frame()
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE)
        spans = np.array(self.spans, "<i8").tobytes()
        self.out.write(struct.pack("<II", ID_FRAME, len(spans)) + spans + struct.pack("<II", SKIPPABLE, len(table)) + table)


class ShardReader:
    """Reads frames of a seekable shard; ``source`` is an open file that can seek."""

    def __init__(self, source):
        import zstandard

        self.source, self.expand = source, zstandard.ZstdDecompressor().decompress
        size = source.seek(0, 2) or source.tell()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a shard with a seek table and checksums")
        source.seek(size - 9 - 12 * count)
        self.frames, at = [], 0
        for packed, full, check in struct.iter_unpack("<III", source.read(12 * count)):
            self.frames.append((at, packed, full, check))
            at += packed
        source.seek(at + 8)
        self.first_ids, self.last_ids = np.frombuffer(source.read(16 * count), "<i8").reshape(-1, 2).T

    def documents(self, wanted: np.ndarray) -> Iterator[Document]:
        """The documents with an id in ``wanted`` (distinct, ascending), from the frames whose ids reach over them."""
        first, last = np.searchsorted(self.last_ids, wanted, "left"), np.searchsorted(self.first_ids, wanted, "right")
        ids = set(wanted.tolist())
        for number in sorted({n for a, b in zip(first.tolist(), last.tolist()) for n in range(a, b)}):
            yield from (doc for doc in self.frame(number) if doc[0] in ids)

    def frame(self, number: int) -> list[Document]:
        """The documents of one frame; a damaged frame raises an error."""
        import xxhash

        at, packed, full, check = self.frames[number]
        self.source.seek(at)
        body = self.expand(self.source.read(packed), max_output_size=full)
        if len(body) != full or xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} is damaged")
        n = struct.unpack_from("<I", body)[0]
        names = np.frombuffer(body, "<i8", n, 4).tolist()
        ends = (4 + 12 * n + 4 * np.cumsum(np.frombuffer(body, "<u4", n, 4 + 8 * n), dtype=np.int64)).tolist()
        return [(None if d == NO_ID else d, body[a:b]) for d, a, b in zip(names, [4 + 12 * n, *ends], ends)]

    def __iter__(self) -> Iterator[Document]:
        for number in range(len(self.frames)):
            yield from self.frame(number)


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and write shards in ascending ``doc_id`` order.

    Id 0 ends each document. A null text is empty; null ids come first; rows with the
    same id stay next to each other. A task writes one shard under a name of its own and
    reports it, so a repeated task leaves no half-written shard in the result.

    Returns the manifest: ``shard, path, n_docs, n_tokens, last_id``, without empty shards.
    """
    folder, vocabulary = folder or new_folder(docs.sparkSession, "tokens"), tokenizer or tokenizer_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        shard = TaskContext.get().partitionId()
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        name = f"{shard:06d}-{uuid.uuid4().hex}.tokens"
        n_docs = n_tokens = 0
        doc_id = None
        with system.open_output_stream(f"{base}/{name}") as out:
            writer = ShardWriter(out)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encode(text.as_py()) + END
                    writer.add(doc_id, ids)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) // 4
            writer.close()
        if n_docs:
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_tokens": [n_tokens],
                                                "last_id": pa.array([doc_id], pa.int64())})

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return keep(ordered.mapInArrow(run, "shard long, path string, n_docs long, n_tokens long, last_id long"), "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards in ``manifest``, read back from the files.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    # One row a shard, so the running total needs no grouping.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = open_folder(path)
                with system.open_input_file(name) as source:
                    reader = ShardReader(source)
                    for number in range(len(reader.frames)):
                        docs = reader.frame(number)
                        counts = np.array([len(ids) // 4 for _, ids in docs], np.int64)
                        ends = start + np.cumsum(counts)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([d for d, _ in docs], pa.int64()), pa.array(ends - counts), pa.array(counts),
                             pa.array([crc32(ids) for _, ids in docs], pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        start = int(ends[-1])

    return (shards.repartition(max(1, manifest.count()))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def read_documents(manifest: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, ids`` (token ids as an array, with the end id) of the documents whose ``doc_id`` is in ``wanted``.

    Ids that no shard holds give no row, repeated ones no further rows, and null is never found. Only
    the manifest, one row a shard, is sent to every task: it tells the shard of an id. Each shard with a
    wanted document is opened once, and only frames that may hold one are decompressed.
    """
    shards = manifest.where("last_id IS NOT NULL").orderBy("shard").select("path", "last_id").collect()
    paths, last = [s.path for s in shards], np.array([s.last_id for s in shards], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            shard = np.searchsorted(last, ids)
            known = shard < len(last)
            yield pa.RecordBatch.from_arrays([pa.array([paths[k] for k in shard[known]], pa.string()), pa.array(ids[known])], names=["path", "doc_id"])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        system, name = open_folder(key[0].as_py())
        with system.open_input_file(name) as source:
            found = list(ShardReader(source).documents(np.sort(table.column("doc_id").to_numpy())))
        return pa.table([pa.array([d for d, _ in found], pa.int64()), pa.array([np.frombuffer(ids, "<u4").astype(np.int64) for _, ids in found], pa.list_(pa.int64()))],
                        names=["doc_id", "ids"])

    placed = wanted.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct().mapInArrow(place, "path string, doc_id long")
    return placed.groupBy("path").applyInArrow(run, "doc_id long, ids array<long>")
