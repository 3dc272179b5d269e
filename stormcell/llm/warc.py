"""WARC archives that are read through an index.

Pages are written as WARC 1.1 records, each a gzip member of its own, and every record's
archive, offset, length, URL and digest go to an index. A reader selects records in the
index, sorts them by place and merges neighbouring byte ranges, so an archive is read in
a few long stretches whatever is selected. A payload that an earlier page already has is
not stored again: its record is a ``revisit`` that names the page with the payload.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stormcell.llm.scratch import keep, new_folder, partitions
from stormcell.llm.token_files import open_folder

LEAST_REVISIT_BYTES = 100
LARGEST_GAP = 64 * 1024
LARGEST_READ = 16 * 1024 * 1024
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, url string, digest string, page_id long"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def one_line(value: str) -> str:
    """Header values cannot hold line breaks."""
    return " ".join(value.split())


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, n_bytes: int, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member. The HTTP header keeps the payload's length, also where the payload is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
               "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {one_line(url)}")
    if revisit:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + pack.flush()


def headers_of(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC headers, HTTP headers and payload."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    warc = headers_of(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, headers_of(http), payload


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index.

    The payload is the html in UTF-8; null is empty. Of equal payloads of at least 100
    bytes the one with the smallest ``page_id`` is stored and the others revisit it;
    shorter ones are all stored. If that id is repeated with the same payload, each of
    its rows is stored. Rows without an id are stored as well. Other columns are ignored.

    A task names its archive itself and reports it in the index, so the archive of a task
    that was lost is never read.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
              .where(f"n >= {LEAST_REVISIT_BYTES} AND page_id IS NOT NULL").groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    revisit = F.col("first_id").isNotNull() & (F.col("page_id") != F.col("first_id"))
    marked = (rows.join(keep(shared, "shared-payloads"), "digest", "left")
              .withColumns({"revisit": F.coalesce(revisit, F.lit(False)), "n_bytes": F.octet_length("payload")})
              .select("page_id", "url", "digest", "n_bytes", F.when(F.col("revisit"), F.col("first_id")).alias("refers_to"), "revisit",
                      F.when(~F.col("revisit"), F.col("payload")).otherwise(F.lit(b"")).alias("payload")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for row in range(batch.num_rows):
                    page_id, url, digest, n_bytes, refers_to, again, body = (c[row].as_py() for c in batch.columns)
                    member = make_record(page_id, url, body, digest, n_bytes, refers_to, again)
                    out.write(member)
                    index.append((f"{folder}/{name}", offset, len(member), url, digest, page_id))
                    offset += len(member)
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*index)) or [[]] * 6, types)],
                                                 names=["archive", "offset", "length", "url", "digest", "page_id"])

    return keep(marked.mapInArrow(run, INDEX_SCHEMA), "warc-index")


def merge_ranges(places: list[tuple[int, int]], largest_gap: int = LARGEST_GAP, largest_read: int = LARGEST_READ) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) places whose bytes are fetched by one read."""
    group: list[tuple[int, int]] = []
    for offset, length in places:
        if group and (offset - sum(group[-1]) > largest_gap or offset + length - group[0][0] > largest_read):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists (all, or any selection of its rows).

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``. Length
    and digest are those of the full payload. A stored payload that does not match its
    digest raises an error.
    """
    # Index rows are small but stand for whole payloads: with a stated number, Spark does not join small partitions.
    placed = (index.select("archive", "offset", "length")
              .repartitionByRange(partitions(index.sparkSession), "archive", "offset").sortWithinPartitions("archive", "offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                by_archive.setdefault(archive, []).append((offset, length))
            for archive, places in by_archive.items():
                system, name = open_folder(archive)
                with system.open_input_file(name) as source:
                    for group in merge_ranges(places):
                        begin = group[0][0]
                        stretch = source.read_at(sum(group[-1]) - begin, begin)
                        yield described([stretch[o - begin: o - begin + n] for o, n in group])

    return placed.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def described(members: list[bytes]) -> pa.RecordBatch:
    """What the records in ``members`` say of their pages."""
    rows = []
    for member in members:
        warc, http, payload = parse_record(member)
        digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
        if warc["WARC-Type"] == "response" and sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
        rows.append(Row(page_of(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"],
                        page_of(warc.get("WARC-Refers-To")), warc.get("WARC-Target-URI")))
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
