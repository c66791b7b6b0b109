"""Web archives: WARC records in ZIP packages, read back by range."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.workspace import materialize, run_folder

# Members of a package, as web-archive collections name them.
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
RECORD_NAME = "urn:page:"
# Compressed bytes of records in a package, and those read by one request.
PACKAGE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20

# Structures of a ZIP file (little-endian): signature, then fields.
END = "<4s4H2LH"  # disks, entries, directory size and offset, comment length
END64 = "<4sQ2H2L4Q"
LOCATOR64 = "<4sLQL"
ENTRY = "<4s6H3L5H2L"
LOCAL = "<4s5H3L2H"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """A response with its payload, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the table has no time of capture
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{RECORD_NAME}{'' if refers_to is None else refers_to}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that Spark names, and the path within it. Arrow calls ``s3a`` and ``s3n`` just ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages in ``folder``; returns their paths, stored.

    Of pages with equal payloads, that with the largest id is written as a
    response, the others as revisits of it. Each task writes packages of its
    own, under names never used before, so a task that runs again leaves at
    most a file that no path names. A null ``html`` is an empty payload; a
    null ``url`` gives a record without address.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    groups = rows.groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
    revisits = pages.select("page_id", F.sha1(html).alias("sha1")).join(groups, "sha1").where(
        ~F.col("page_id").eqNullSafe(F.col("first_id"))
    ).select(F.col("page_id").alias("of_page"), F.col("sha1").alias("of_sha1"), "first_id", F.lit(True).alias("revisit")).distinct()
    same = F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("sha1") == F.col("of_sha1"))
    rows = rows.join(revisits, same, "left").select("page_id", "url", "html", "first_id", F.col("revisit").isNotNull().alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        record = next(records, None)
        while record is not None:
            path, index, size = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            store, inner = file_store(path)
            store.create_dir(inner.rpartition("/")[0])
            with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while record is not None and size < package_bytes:
                        digest = payload_digest(record["html"])
                        data = warc_record(record["page_id"], record["url"], record["html"], digest, record["first_id"], record["revisit"])
                        packed = zlib.compress(data, 6, wbits=31)
                        member.write(packed)
                        index.append(f"{size} {len(packed)}\n")
                        size += len(packed)
                        record = next(records, None)
                package.writestr(INDEX, "".join(index))
            yield pa.record_batch([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    return materialize(rows.mapInArrow(write, "path string, records bigint"), "packages")


def package_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of the ZIP ``file`` begin, and their sizes, from its directory alone."""
    fields = lambda form, at: struct.unpack(form, file.read_at(struct.calcsize(form), at))
    size = file.size()
    tail = file.read_at(min(size, struct.calcsize(END) + 0xFFFF), max(0, size - struct.calcsize(END) - 0xFFFF))
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory found")
    *_, entries, length, offset, _ = struct.unpack_from(END, tail, at)
    if entries == 0xFFFF or 0xFFFFFFFF in (length, offset):
        end64 = fields(LOCATOR64, size - len(tail) + at - struct.calcsize(LOCATOR64))[2]
        *_, entries, length, offset = fields(END64, end64)
    directory, at, members = file.read_at(length, offset), 0, {}
    for _ in range(entries):
        entry = struct.unpack_from(ENTRY, directory, at)
        method, packed, full, name, extra, comment, start = (entry[i] for i in (4, 8, 9, 10, 11, 12, 16))
        at += struct.calcsize(ENTRY)
        label, more = directory[at:at + name].decode(), directory[at + name:at + name + extra]
        at += name + extra + comment
        while len(more) >= 4:
            kind, n = struct.unpack_from("<2H", more)
            if kind == 1:  # the numbers that did not fit 32 bits, in this order
                large = iter(struct.unpack_from(f"<{n // 8}Q", more, 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                start = next(large) if start == 0xFFFFFFFF else start
            more = more[4 + n:]
        if method == zipfile.ZIP_STORED:
            *_, name, extra = fields(LOCAL, start)
            members[label] = (start + struct.calcsize(LOCAL) + name + extra, packed)
    return members


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole records of about ``RANGE_BYTES``, from each package's index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            starts: list[int] = []
            sizes: list[list[int]] = []
            store, inner = file_store(path)
            with store.open_input_file(inner) as file:
                members = package_members(file)
                begin = members[RECORDS][0]
                for line in file.read_at(members[INDEX][1], members[INDEX][0]).splitlines():
                    at, size = map(int, line.split())
                    if not sizes or begin + at + size - starts[-1] > RANGE_BYTES:
                        starts.append(begin + at)
                        sizes.append([])
                    sizes[-1].append(size)
            yield pa.record_batch(
                [pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.list_(pa.int64()))], ["path", "start", "sizes"],
            )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and HTTP payload of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def _page_of(name: str | None) -> int | None:
    number = (name or "")[len(RECORD_NAME) + 1:-1]
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            store, inner = file_store(path)
            with store.open_input_file(inner) as file:
                data = memoryview(file.read_at(sum(sizes), start))
            rows, at = [], 0
            for size in sizes:
                headers, payload = parse_record(zlib.decompress(data[at:at + size], wbits=31))
                at += size
                rows.append((
                    _page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                    _page_of(headers.get("WARC-Refers-To")), headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                    payload if headers["WARC-Type"] == "response" else None,
                ))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch(
                [pa.array(values, t) for values, t in zip(zip(*rows), types)],
                ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload"],
            )


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of ``packages`` (``path``), read by range without unpacking anything to disk.

    One task per package reads its directory and index; the records are then
    read in ranges of a few megabytes that are dealt over all tasks. Returns
    ``page_id``, ``url``, ``record_type``, ``refers_to`` (null for responses),
    ``payload_digest`` and ``payload`` (null for revisits).
    """
    ranges = packages.select("path").mapInArrow(_ranges, "path string, start bigint, sizes array<bigint>")
    return ranges.repartition("path", "start").mapInArrow(
        _read, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages in a new folder and return the records read back."""
    return read_packages(write_packages(pages, run_folder(pages.sparkSession, "archive")))


def payload_sizes(records: DataFrame) -> DataFrame:
    """``records`` (from ``read_packages``) with ``payload_bytes``; a revisit has the size of what it refers to."""
    sized = records.withColumn("own_bytes", F.octet_length("payload").cast("long")).drop("payload")
    stored = materialize(sized, "records")
    responses = stored.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("of_digest")).agg(
        F.max("own_bytes").alias("payload_bytes"))
    revisits = stored.where("record_type = 'revisit'").join(responses, F.col("payload_digest") == F.col("of_digest"))
    columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    own = stored.where("record_type = 'response'").withColumn("payload_bytes", F.col("own_bytes"))
    return own.select(*columns).unionByName(revisits.select(*columns))
