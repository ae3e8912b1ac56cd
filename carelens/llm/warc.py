"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress independently. A bundle ends with a seek table in a
skippable frame, and an index maps each record to its frame and its place inside it, so one record can be
read without the rest of the bundle.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from carelens.llm.text import in_blocks, written

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
INDEX = "page_id long, file string, frame long, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
NO_PAGE = "none"


class BundleWriter:
    """Writes records to one bundle; locations are the offset of the frame in the file and inside the frame."""

    def __init__(self, folder: str, name: str):
        self.file = f"{folder}/{name}"
        fs, path = FileSystem.from_uri(self.file)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.written, self.frame, self.sizes = fs.open_output_stream(path, compression=None), 0, bytearray(), []

    def add(self, record: bytes) -> tuple[int, int, int]:
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        at = self.written, len(self.frame), len(record)
        self.frame += record
        return at

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written, self.frame = self.written + len(packed), bytearray()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def seek_table(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the end of a bundle."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(size - 9 - 8 * count)
    packed = [a for a, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_before, n) for sum_before, n in zip(_running(packed), packed)]


def _running(sizes: list[int]) -> Iterator[int]:
    total = 0
    for n in sizes:
        yield total
        total += n


def record_bytes(page_id: int | None, url: str, digest: str, size: int, payload: bytes, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{NO_PAGE if page_id is None else page_id}>"), ("WARC-Date", date),
               ("WARC-Target-URI", re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url)),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", len(http) + len(payload))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of decompressed bytes, in the order of RECORDS; digests of responses are worked out anew."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(headers["Content-Length"])
        http_end = data.index(b"\r\n\r\n", start) + 4
        payload = data[http_end:at]
        size = int(re.search(rb"Content-Length: (\d+)", data[start:http_end])[1])
        page_id, target = (re.search(r"<urn:page:(.*)>", headers.get(k, ""))  for k in ("WARC-Record-ID", "WARC-Refers-To"))
        url = re.sub(r"%([0-2][0-9A-F])", lambda m: chr(int(m[1], 16)), headers["WARC-Target-URI"])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
        yield (None if page_id[1] == NO_PAGE else int(page_id[1]), url, headers["WARC-Type"], int(target[1]) if target else None,
               size, digest, payload if headers["WARC-Type"] == "response" else None)
        at += 4


def write_archives(pages: DataFrame, folder: str, least_copy: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into bundles under a shared folder and return their index.

    pages needs page_id, url and html; other columns are ignored. The payload is the html in UTF-8; a null
    html or url is empty. Of equal payloads of at least `least_copy` bytes, the one with the largest page_id
    is stored and the others refer to it. Rows that repeat that page_id are stored again. An empty table
    gives no bundle. Bundles of failed task attempts have names that the index doesn't list.
    """
    texts = pages.select(F.col("page_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("url", "html")))
    digests = texts.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")})
    kept = (digests.filter(F.col("size") >= least_copy).groupBy(F.col("digest").alias("same"))
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).filter("copies > 1"))
    joined = digests.join(kept, (F.col("digest") == F.col("same")) & (F.col("size") >= least_copy), "left")
    refers_to = F.when(F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    records = joined.select("page_id", "url", "digest", "size", refers_to.alias("refers_to"),
                            F.when(refers_to.isNull(), F.col("html")).cast("binary").alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        bundle, number = None, 0
        for batch in (part for b in batches for part in in_blocks(b, "html")):
            rows = []
            for r in batch.to_pylist():
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    bundle, number = BundleWriter(folder, f"{task}-{number}.warc.zst"), number + 1
                record = record_bytes(r["page_id"], r["url"], r["digest"], r["size"], r["html"] or b"", r["refers_to"], date)
                rows.append((r["page_id"], bundle.file, *bundle.add(record)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["page_id", "file", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return written(records.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles that an index names, read frame by frame."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for b in batches for x in b.column("file").to_pylist()):
            fs, path = FileSystem.from_uri(name)
            with fs.open_input_file(path) as file:
                for offset, size in seek_table(file, file.size()):
                    file.seek(offset)
                    rows = list(parse_records(zstandard.ZstdDecompressor().decompress(file.read(size))))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                        ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    files = index.select("file").distinct()
    return files.repartition(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(read, RECORDS)


def read_record(file: str, frame: int, offset: int, length: int) -> tuple:
    """One record by its index entry; reads and decompresses its frame alone."""
    fs, path = FileSystem.from_uri(file)
    with fs.open_input_file(path) as f:
        size = dict(seek_table(f, f.size()))[frame]
        f.seek(frame)
        return next(parse_records(zstandard.ZstdDecompressor().decompress(f.read(size))[offset:offset + length]))
