"""Web archives in ZIP packages: writing WARC records, and reading them back by byte ranges.

Each task writes packages of its own: a stored (uncompressed) member ``archive/data.warc.gz`` with one
gzip block per record, and ``indexes/index.cdx`` with the place of each record. A reader finds both
through the package's central directory (or its ZIP64 form) and reads only the byte ranges that it
needs; nothing is extracted. Files are reached through the file system that the folder's address names.

Tasks name their packages uniquely and report them; only packages of finished tasks are read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.batches import shuffles_removed, slices

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Payload bytes in a package, and stored bytes that a reader takes at a time.
PACKAGE_BYTES, RANGE_BYTES = 512 << 20, 4 << 20
CAPTURED = "2000-01-01T00:00:00Z"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or without the payload a revisit of the page it refers to."""
    name = lambda i: "<urn:page:" + ("" if i is None else str(i)) + ">"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit"), f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {CAPTURED}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " and c != "%" and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest_of(payload)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORDS``; digest and size of a response come from the payload itself."""
    from urllib.parse import unquote

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    url = fields.get("WARC-Target-URI")
    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), digest_of(payload)
    return number(fields["WARC-Record-ID"]), url and unquote(url), kind, number(fields.get("WARC-Refers-To")), digest, size, payload


def package_members(source, size: int) -> dict[str, tuple[int, int]]:
    """(first byte, length) of each stored member, from the central directory. ``source`` can seek and read."""
    def read(at: int, length: int) -> bytes:
        source.seek(at)
        return source.read(length)

    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory: not a ZIP package")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        (far,) = struct.unpack("<Q", locator[8:16])
        count, length, start = struct.unpack("<QQQ", read(far + 32, 24))
    entries, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", entries[at + 10 : at + 12])
        packed, plain, n_name, n_extra, n_comment = struct.unpack("<IIHHH", entries[at + 20 : at + 34])
        (header,) = struct.unpack("<I", entries[at + 42 : at + 46])
        name = entries[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = entries[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # 64-bit values for those of the fields above that are all ones, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + n :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", read(header + 26, 4))
            found[name] = (header + 30 + own_name + own_extra, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record per row below ``folder``; returns (path, records) of each package.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response and the others revisit it. A null payload is empty; a page without an id is a response.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    keys = rows.where((F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1("payload").alias("digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(first, "digest").where("page_id != refers_to").distinct()
    with_first = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        package = None

        def closed() -> pa.RecordBatch:
            stream, zipped, member, index, path, _, _ = package
            member.close()
            zipped.writestr(INDEX, "".join(index))
            zipped.close()
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

        for part in slices(batches):
            for row in zip(*(part.column(k).to_pylist() for k in range(4)), strict=True):
                if package is None:
                    path = f"{root}/{uuid.uuid4().hex}.wacz"
                    stream = system.open_output_stream(path)
                    zipped = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    package = [stream, zipped, zipped.open(DATA, "w", force_zip64=True), [], path, 0, 0]
                packer = zlib.compressobj(1, wbits=31)
                block = packer.compress(warc_record(*row)) + packer.flush()
                package[2].write(block)
                package[3].append(f"{package[5]} {len(block)}\n")
                package[5] += len(block)
                package[6] += len(row[2])
                if package[6] >= PACKAGE_BYTES:
                    yield closed()
                    package = None
        if package:
            yield closed()

    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    with shuffles_removed(pages.sparkSession):
        return with_first.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """The records of packages (column ``path``) as ``RECORDS``; a revisit has no payload of its own."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_file(path) as source:
                    members = package_members(source, source.size())
                    (data, _), (index, length) = members[DATA], members[INDEX]
                    source.seek(index)
                    spans: list[list[int]] = []
                    for line in source.read(length).splitlines():
                        start, size = map(int, line.split())
                        if not spans or spans[-1][1] >= RANGE_BYTES:
                            spans.append([data + start, 0])
                        spans[-1][1] += size
                if spans:
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(spans), "start": [s for s, _ in spans], "length": [n for _, n in spans]})

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start, length in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                with system.open_input_file(path) as source:
                    source.seek(start)
                    rest, records = source.read(length), []
                while rest:
                    block = zlib.decompressobj(wbits=31)
                    records.append(parse_record(block.decompress(rest)))
                    rest = block.unused_data  # the next record
                    if len(records) == 256 or not rest:
                        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in records], kind) for k, kind in enumerate(kinds)], names=names)
                        records = []

    spans = packages.select("path").mapInArrow(ranges, "path string, start long, length long")
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)
