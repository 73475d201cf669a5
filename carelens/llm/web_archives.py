"""Web pages as WARC records in ZIP packages, read back by ranges.

A package holds members with gzip-compressed WARC records, stored without further
compression, and an index for each. A reader takes the package's directory (ZIP64 or
not), finds all such members and their indexes, and reads single records at their place
in the package; nothing is extracted. Written packages have one member with records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import open_input, write_file
from carelens.llm.tables import read_table, spread, stored
from carelens.session import job_dir

RECORDS = "records.warc.gz"
PACKAGE_BYTES = 32 << 20
READ_BYTES = 8 << 20
SCAN_BYTES = 1 << 16
LEAST_SHARED_BYTES = 100
WARC_DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGESTS = ("sha1", "sha256", "md5")
LOCAL_HEADER = struct.Struct("<26xHH")


def _page_urn(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_id(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. A revisit has the HTTP header of the page but not its payload."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = " ".join((url or "about:blank").split())
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_page_urn(page)}", f"WARC-Date: {WARC_DATE}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_page_urn(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _as_hex(digest: str) -> tuple[str, str]:
    """(algorithm, lower-case hex) of a digest header, whose value may be in base 32 as well."""
    name, _, value = digest.rpartition(":")
    name = name.lower().replace("-", "")
    size = hashlib.new(name).digest_size if name in DIGESTS else 0
    if size and len(value.rstrip("=")) == -(-size * 8 // 5):
        value = base64.b32decode(value.rstrip("=").upper() + "=" * (-len(value.rstrip("=")) % 8)).hex()
    return name, value.lower()


def _headers(head: bytes) -> dict[str, str]:
    """Fields by lower-case name; a line that starts with a blank goes on the one before."""
    lines = head.decode("utf-8", "replace").replace("\r\n", "\n").replace("\n ", " ").replace("\n\t", " ").split("\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def parse_record(record: bytes) -> dict | None:
    """Fields of a response or revisit; null for records of other kinds.

    ``page_id`` and ``refers_to`` are null where the record ids are no page numbers, as in
    archives of other origin; ``record_id`` has the id as it stands. ``payload`` is null for
    revisits, whose size and digest are those their headers state. A SHA-256 digest of a
    response is always worked out; whatever digest the record has must be right.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = rest[:int(fields["content-length"])]
    http, body = block, b""
    if block.startswith(b"HTTP/") or kind == "revisit":
        http, _, body = block.partition(b"\r\n\r\n")
    else:
        http, body = b"", block
    stated = _headers(http).get("content-length", "")
    algorithm, digest = _as_hex(fields.get("warc-payload-digest", ""))
    if kind == "response":
        cut_off = len(block) < int(fields["content-length"])
        if cut_off or (algorithm in DIGESTS and hashlib.new(algorithm, body).hexdigest() != digest):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        digest = hashlib.sha256(body).hexdigest()
    size = len(body) if kind == "response" else int(stated) if stated.isdigit() else None
    return {"page_id": _page_id(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": _page_id(fields.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest or None,
            "payload": body if kind == "response" else None, "record_id": fields.get("warc-record-id")}


def _index_of(member: str) -> str:
    return f"{member}.index.jsonl"


def package(records: list[bytes]) -> bytes:
    """A ZIP package of WARC records and their index."""
    packed = [gzip.compress(r, 1, mtime=0) for r in records]
    index, at = [], 0
    for record in packed:
        index.append(json.dumps({"offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
            member.writelines(packed)
        archive.writestr(zipfile.ZipInfo(_index_of(RECORDS)), "\n".join(index))
    return out.getvalue()


def _compressed_records(file, start: int, size: int) -> Iterator[tuple[int, int]]:
    """(position, length) of each gzip member in a stretch of an open file."""
    file.seek(start)
    begin, read, data, member = start, 0, b"", zlib.decompressobj(wbits=31)
    while data or read < size:
        if not data:
            data = file.read(min(SCAN_BYTES, size - read))
            if not data:
                break
            read += len(data)
        member.decompress(data)
        data = member.unused_data
        if member.eof:
            end = start + read - len(data)
            yield begin, end - begin
            begin, member = end, zlib.decompressobj(wbits=31)
    if begin != start + size:
        raise ValueError("the last record is cut off")


def record_ranges(file) -> Iterator[tuple[int, int]]:
    """(position in the package, length) of each record of an open package.

    Records of a member without an index are found by reading it through.
    """
    with zipfile.ZipFile(file) as archive:
        members = [m for m in archive.infolist() if m.filename.lower().endswith((".warc", ".warc.gz"))]
        if not members:
            raise ValueError("the package has no WARC records")
        if any(m.compress_type != zipfile.ZIP_STORED or not m.filename.lower().endswith(".gz") for m in members):
            raise ValueError("only stored members with compressed records can be read by ranges")
        names = set(archive.namelist())
        indexes = [archive.read(_index_of(m.filename)).decode().splitlines() if _index_of(m.filename) in names else None
                   for m in members]
    for member, index in zip(members, indexes):
        file.seek(member.header_offset)
        name, extra = LOCAL_HEADER.unpack(file.read(LOCAL_HEADER.size))
        start = member.header_offset + LOCAL_HEADER.size + name + extra
        if index is None:
            yield from _compressed_records(file, start, member.file_size)
        else:
            for entry in map(json.loads, index):
                yield start + entry["offset"], entry["length"]


def with_first_copy(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) plus digest and refers_to: the smallest page_id
    with the same payload, null for that page itself and for payloads under 100 bytes.

    Rows that share the smallest page_id are all responses; so are pages whose copies
    have no page_id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copies = (pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
              .where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    return (rows.join(copies.select("digest", "first"), "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first"))


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write pages as WARC packages; returns the list of packages (path).

    Null html is an empty payload. Only listed packages count: one left by a task that
    ran twice is in no list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            write_file(path, package(records))
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(warc_record(page, url, payload, digest, refers_to))
                size += len(records[-1])
                if size >= package_bytes:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return stored(with_first_copy(pages).select(*columns).mapInArrow(write, "path string"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """All responses and revisits in the listed packages, in the columns that
    ``parse_record`` describes.

    One pass lists stretches of neighbouring records, the next reads them in parallel.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                stretches, end = [], None
                with open_input(path) as file:
                    for start, length in record_ranges(file):
                        if start != end or end - stretches[-1]["start"] >= READ_BYTES:
                            stretches.append({"path": path, "start": start, "lengths": []})
                        stretches[-1]["lengths"].append(length)
                        end = start + length
                yield pa.RecordBatch.from_pylist(stretches, schema=pa.schema(
                    [("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as file:
                    file.seek(row["start"])
                    found = [parse_record(gzip.decompress(file.read(n))) for n in row["lengths"]]
                yield pa.RecordBatch.from_pylist([record for record in found if record], schema=result)

    result = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                        ("record_id", pa.string())])
    stretches = stored(spread(packages).mapInArrow(locate, "path string, start long, lengths array<long>"), "stretches")
    return (spread(stretches).mapInArrow(
                read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
                      "payload binary, record_id string"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages and list the records read back."""
    packages = write_packages(read_table(spark, data_dir, "pages"), job_dir(spark, "llm/warc"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
