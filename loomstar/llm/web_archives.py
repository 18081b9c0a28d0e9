"""Web archives in ZIP packages: written from pages, and read by record without extraction.

A package holds one WARC file and its index, both stored as they are; each record in the file is a
gzip member of its own. A reader finds both through the central directory at the end of the package,
also in its ZIP64 form, and then reads and unpacks only the byte ranges of the records it wants. Pages with equal payloads are kept once; the others are
revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.session import scratch_path
from loomstar.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"

#: A package is closed once its archive has this many bytes.
PACKAGE_BYTES = 256 << 20

#: Index entries in one range that is read at a time, and the most that a read task is meant to take.
READ_ENTRIES, TASK_ENTRIES = 2_000, 200_000

_LARGE = 0xFFFFFFFF
_DATE = "2000-01-01T00:00:00Z"  # records carry no time of their own, so that equal input gives equal files


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record. A revisit has no payload, but names the digest and length of it."""
    body = b"" if revisit else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {json.dumps(url or '')[1:-1]}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class PackageWriter:
    """Writes a package in one pass: members are stored, sizes follow in the central directory."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        system, path = _open(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path)
        self.at = 0
        self.members: list[tuple[bytes, int, int, int]] = []
        self.entries: list[str] = []
        self._begin(ARCHIVE)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.at += len(data)

    def _begin(self, name: str) -> None:
        self.name, self.header, self.crc = name.encode(), self.at, 0
        # Flag 8: checksum and sizes come after the data.
        self._write(struct.pack("<4s5H3I2H", b"PK\3\4", 45, 8, 0, 0, 33, 0, 0, 0, len(self.name), 0) + self.name)
        self.start = self.at

    def _end(self) -> None:
        size = self.at - self.start
        self.members.append((self.name, self.header, size, self.crc))
        self._write(struct.pack("<4sI2Q", b"PK\7\10", self.crc, size, size))

    def _data(self, data: bytes) -> None:
        self.crc = zlib.crc32(data, self.crc)
        self._write(data)

    def add(self, record: bytes) -> None:
        record = gzip.compress(record, compresslevel=6, mtime=0)
        self.entries.append(f'{{"offset":{self.at - self.start},"length":{len(record)}}}\n')
        self._data(record)

    def close(self) -> None:
        self._end()
        self._begin(INDEX)
        for i in range(0, len(self.entries), 10_000):
            self._data("".join(self.entries[i : i + 10_000]).encode())
        self._end()
        directory = self.at
        for name, header, size, crc in self.members:
            extra = struct.pack("<2H3Q", 1, 24, size, size, header)
            self._write(struct.pack("<4s6H3I5H2I", b"PK\1\2", 45, 45, 8, 0, 0, 33, crc, _LARGE, _LARGE, len(name), len(extra), 0, 0, 0, 0, _LARGE) + name + extra)
        end, count = self.at, len(self.members)
        self._write(struct.pack("<4sQ2H2I4Q", b"PK\6\6", 44, 45, 45, 0, 0, count, count, end - directory, directory))
        self._write(struct.pack("<4sIQI", b"PK\6\7", 0, end, 1))
        self._write(struct.pack("<4s4H2IH", b"PK\5\6", 0, 0, min(count, 0xFFFF), min(count, 0xFFFF), _LARGE, _LARGE, 0))
        self.file.close()


class PackageReader:
    """Finds stored members of a ZIP file by its directories and reads ranges of them."""

    def __init__(self, uri: str) -> None:
        system, path = _open(uri)
        self.file = system.open_input_file(path)
        self.members = dict(self._directory())

    def _at(self, offset: int, length: int) -> bytes:
        return self.file.read_at(length, offset)

    def _directory(self) -> Iterator[tuple[str, tuple[int, int]]]:
        size = self.file.size()
        tail_at = max(0, size - 22 - 0xFFFF)
        tail = self._at(tail_at, size - tail_at)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        count, length, offset = struct.unpack_from("<H2I", tail, end + 10)
        locator = tail_at + end - 20
        if locator >= 0 and (found := self._at(locator, 20))[:4] == b"PK\6\7":
            count, length, offset = struct.unpack_from("<3Q", self._at(struct.unpack_from("<Q", found, 8)[0], 56), 32)
        directory, at = self._at(offset, length), 0
        for _ in range(count):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, full, name_length, extra_length, comment_length = struct.unpack_from("<2I3H", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46 : at + 46 + name_length].decode()
            extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
            while len(extra) >= 4:
                kind, long = struct.unpack_from("<2H", extra)
                if kind == 1:  # ZIP64: only the fields that don't fit above, in this order
                    wide = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                    full = next(wide) if full == _LARGE else full
                    packed = next(wide) if packed == _LARGE else packed
                    header = next(wide) if header == _LARGE else header
                extra = extra[4 + long :]
            if method == 0:
                local = self._at(header, 30)
                yield name, (header + 30 + sum(struct.unpack_from("<2H", local, 26)), full)
            at += 46 + name_length + extra_length + comment_length

    def read(self, member: str, offset: int, length: int) -> bytes:
        start, size = self.members[member]
        return self._at(start + offset, min(length, size - offset))

    def lines(self, member: str, block: int = 1 << 20) -> Iterator[bytes]:
        rest, (_, size) = b"", self.members[member]
        for at in range(0, size, block):
            *full, rest = (rest + self.read(member, at, block)).split(b"\n")
            yield from full
        if rest:
            yield rest


def with_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """page_id, url, html, digest, revisit, refers_to: of equal payloads the smallest page_id stays.

    A null html counts as empty. Rows that repeat the smallest page_id are responses too, and so
    are rows without page_id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    first = pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    return (
        pages.join(first.filter("n > 1").drop("n"), "digest", "left")
        .select("page_id", "url", "html", revisit.alias("revisit"), F.when(revisit, F.col("first")).alias("refers_to"))
    )


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (see with_revisits) into packages under folder; one row (package, entries) each.

    Every attempt of a task writes files of its own, so after a lost executor only those named in
    the result count.
    """

    def write(batches):
        done, writer = [], None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "revisit", "refers_to")), strict=True):
                page_id, url, html, revisit, refers_to = (value.as_py() for value in row)
                payload = (html or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                writer = writer or PackageWriter(f"{folder}/{uuid.uuid4().hex}.zip")
                writer.add(warc_record(page_id, url, payload, digest, refers_to, revisit))
                if writer.at >= PACKAGE_BYTES:
                    writer.close()
                    done.append((writer.uri, len(writer.entries)))
                    writer = None
        if writer:
            writer.close()
            done.append((writer.uri, len(writer.entries)))
        uris, entries = zip(*done, strict=True) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(uris, pa.string()), pa.array(entries, pa.int64())], ["package", "entries"])

    return pages.mapInArrow(write, "package string, entries long")


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of packages: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    packages has the rows that write_packages returns, written or cached, as they are read twice.
    Tasks share the work by ranges of index entries, so one large package has many readers. For
    responses, digest and length are computed from the payload that was read.
    """

    def ranges(batches):
        for batch in batches:
            for uri in batch.column("package").to_pylist():
                reader, chunk = PackageReader(uri), []
                for line in reader.lines(INDEX):
                    entry = json.loads(line)
                    chunk.append((entry["offset"], entry["length"]))
                    if len(chunk) == READ_ENTRIES:
                        yield _range_row(uri, chunk)
                        chunk = []
                if chunk:
                    yield _range_row(uri, chunk)

    def read(batches):
        for batch in batches:
            for uri, offsets, lengths in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                reader = PackageReader(uri)
                for begin in range(0, len(offsets), 200):
                    records = [parse_record(gzip.decompress(reader.read(ARCHIVE, o, n))) for o, n in zip(offsets[begin : begin + 200], lengths[begin : begin + 200], strict=True)]
                    yield pa.RecordBatch.from_pylist(records, schema=_RECORDS)

    spread = packages.select("package").mapInArrow(ranges, "package string, offsets array<long>, lengths array<long>")
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return spread.repartition(_read_tasks(packages)).mapInArrow(read, schema)


_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _read_tasks(packages: DataFrame) -> int:
    """Ranges are small rows that stand for much work, so their number of tasks follows from the entries."""
    entries, ranges = packages.agg(F.sum("entries"), F.sum(F.ceil(F.col("entries") / READ_ENTRIES))).first()
    wanted = max(packages.sparkSession.sparkContext.defaultParallelism, -(-(entries or 0) // TASK_ENTRIES))
    return max(1, min(ranges or 0, wanted))


def _range_row(uri: str, chunk: list[tuple[int, int]]) -> pa.RecordBatch:
    offsets, lengths = map(list, zip(*chunk, strict=True))
    return pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([offsets]), pa.array([lengths])], ["package", "offsets", "lengths"])


def parse_record(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:page:") : -1]) else None
    payload = rest[: int(fields["Content-Length"])]
    out = {"page_id": page("WARC-Record-ID"), "url": json.loads(f'"{fields["WARC-Target-URI"]}"'), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if fields["WARC-Type"] == "revisit":
        return out | {"payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": int(fields["X-Payload-Length"]), "payload": None}
    return out | {"payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(), "payload_bytes": len(payload), "payload": payload}


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in packages in the shared scratch folder, then read every record back."""
    folder = scratch_path(spark, "web-archive")
    manifest = f"{folder}/manifest"
    write_packages(with_revisits(read_table(spark, base_dir, "pages")), f"{folder}/packages").write.parquet(manifest)
    return read_packages(spark.read.parquet(manifest)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
