"""Web archives packed in ZIP files: writing them, and reading single records without unpacking.

A package holds one compressed WARC file and its index as stored (not deflated) members, so a record is a plain byte
range of the package. A reader takes the end of the file, finds the central directory (through the ZIP64 records where
offsets or counts need them), locates the members, reads the index, and then fetches records by range.

Records with equal payloads of at least ``MIN_SHARED_BYTES`` are written once: the one with the smallest identifier is
the response, the others are revisits that refer to it. NULL payloads are empty. Packages are named at random and
listed only by tasks that succeed, so a task that runs twice leaves an unlisted file and no double records.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import utf8
from tessera.session import run_dir
from tessera.sources import table_path

MIN_SHARED_BYTES = 100
PACKAGE_BYTES = 64 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
TAIL_BYTES = 22 + 65535 + 20  # end record, its longest comment, and the ZIP64 locator before it


def warc_record(record_id: str, url: str, digest: str, size: int, payload: bytes | None, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the response's identifier."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}"]
    head += [f"WARC-Record-ID: <urn:page:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    head += [f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>"]
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict:
    """The fields and the payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    page = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
    return {
        "record_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": size,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name to (offset of its data, length) of a ZIP file's stored members."""
    file.seek(max(0, size - TAIL_BYTES))
    tail = file.read(min(size, TAIL_BYTES))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<8xQ", tail[end - 20 : end - 4])[0])
        count, length, start = struct.unpack("<32xQQQ", file.read(56))
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, packed, whole, name_size, extra_size, note_size, offset = struct.unpack(
            "<10xH8xIIHHH8xI", directory[at : at + 46]
        )
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                whole, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (whole, packed, offset))
            extra = extra[4 + width :]
        if method == 0:
            file.seek(offset)
            own_name, own_extra = struct.unpack("<26xHH", file.read(30))  # may differ from the directory's
            members[name] = (offset + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return members


def read_index(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Offset within the package and length of every record."""
    members = stored_members(file, size)
    base, (start, length) = members[ARCHIVE][0], members[INDEX]
    file.seek(start)
    entries = [json.loads(line) for line in file.read(length).splitlines()]
    return [(base + entry["offset"], entry["length"]) for entry in entries]


class _Package:
    """A package being written: records go to the archive member, then the index follows."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, record_id: str, record: bytes) -> None:
        self.index.append(json.dumps({"id": record_id, "offset": self.size, "length": len(record)}))
        self.archive.write(record)
        self.size += len(record)

    def close(self) -> dict:
        self.archive.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return {"path": self.path, "records": len(self.index)}


def mark_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "payload") -> DataFrame:
    """``pages`` with ``digest``, ``size`` and, for revisits, ``refers_to``.

    Only digests and identifiers are grouped; a payload with very many copies is reduced before the shuffle.
    """
    sized = pages.withColumn("digest", F.sha2(payload, 256)).withColumn("size", F.octet_length(payload).cast("long"))
    shared = sized.where(F.col("size") >= MIN_SHARED_BYTES)
    firsts = shared.groupBy(F.col("digest").alias("_digest")).agg(
        F.min(page_id).alias("_first"), F.count("*").alias("_copies")
    )
    firsts = firsts.where(F.col("_copies") > 1).drop("_copies")
    joined = sized.join(firsts, (F.col("digest") == F.col("_digest")) & (F.col("size") >= MIN_SHARED_BYTES), "left")
    refers_to = F.when(F.col("_first") != F.col(page_id), F.col("_first"))
    return joined.withColumn("refers_to", refers_to).drop("_digest", "_first")


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, payload) as packages under ``folder``; returns their ``path`` and ``records``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for i in range(len(batch)):
                page, url, digest, size, refers_to, payload = (column[i].as_py() for column in batch.columns)
                package = package or _Package(folder)
                record_id = "" if page is None else page
                package.add(record_id, warc_record(record_id, url or "", digest, size, payload, refers_to))
                if package.size >= package_bytes:
                    yield pa.RecordBatch.from_pylist([package.close()])
                    package = None
        if package:
            yield pa.RecordBatch.from_pylist([package.close()])

    text = lambda name: F.col(name).cast("string").alias(name)
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")
    rows = mark_revisits(pages).select(text("page_id"), "url", "digest", "size", text("refers_to"), payload)
    listing = f"{folder}/packages"
    rows.mapInArrow(write, "path string, records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in column ``path``, read by byte range through each package's index."""
    kind = (
        "record_id string, url string, record_type string, refers_to string, payload_digest string, "
        "payload_bytes long, payload binary"
    )
    schema = pa.schema(
        [(name, pa.string()) for name in ("record_id", "url", "record_type", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = fs.FileSystem.from_uri(path)
                with system.open_input_file(inner) as file:
                    index = read_index(file, file.size())
                    for start in range(0, len(index), 200):
                        records = []
                        for offset, length in index[start : start + 200]:
                            file.seek(offset)
                            records.append(parse_record(file.read(length)))
                        yield pa.RecordBatch.from_pylist(records, schema)

    spread = packages.select("path").repartition(max(1, packages.count()), "path")
    return spread.mapInArrow(read, kind)


def archive_round_trip_query(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as archives and read back: type, digest and size of each record.

    The digest of a response is taken anew from the payload that was read.
    """
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", utf8("html").alias("payload"))
    records = read_archives(write_archives(pages, run_dir(spark, "archives")))
    whole = F.col("record_type") == "response"
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
