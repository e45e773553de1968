"""Web archives: WARC records in ZIP packages whose members are stored, so that ranges can be read in place.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj`` (one line per record with its offset and length). The reader
parses the package's central directory, also in its ZIP64 form, finds where the stored
members start, reads the index, and fetches records by range. It extracts nothing.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import open_folder, publish_file, stored
from tidewater.workspace import fresh_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
READ_BYTES = 4 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A stored file inside a package: where its bytes start, and how many there are."""

    offset: int
    size: int


def _zip64_fields(extra: bytes, wanted: int) -> list[int]:
    """The 64-bit values of a ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return list(struct.unpack_from(f"<{wanted}Q", extra, at + 4))
        at += 4 + size
    raise ValueError("a ZIP64 extra field is missing")


def _directory_range(read_at, size: int) -> tuple[int, int, int]:
    """Entries, size and offset of the central directory, from the end record or its ZIP64 form."""
    start = max(0, size - 65_557)
    tail = read_at(size - start, start)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and (at + 22 > len(tail) or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("not a ZIP package: no end record")
    entries, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if entries == 0xFFFF or 0xFFFFFFFF in (length, offset):
        signature, _, record, _ = struct.unpack("<4sIQI", read_at(20, start + at - 20))
        if signature != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        entries, length, offset = struct.unpack_from("<QQQ", read_at(56, record), 32)
    return entries, length, offset


def stored_members(read_at, size: int) -> dict[str, Member]:
    """Name -> place of every stored member. ``read_at(count, offset)`` reads from a package of ``size`` bytes."""
    entries, length, offset = _directory_range(read_at, size)
    directory, at, found = read_at(length, offset), 0, {}
    for _ in range(entries):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        values = {"full": full, "packed": packed, "header": header}
        large = [k for k, v in values.items() if v == 0xFFFFFFFF]
        if large:
            tail = directory[at + 46 + name: at + 46 + name + extra]
            values |= dict(zip(large, _zip64_fields(tail, len(large))))
        if method == zipfile.ZIP_STORED:
            name_size, extra_size = struct.unpack("<HH", read_at(4, values["header"] + 26))
            place = Member(values["header"] + 30 + name_size + extra_size, values["packed"])
            found[directory[at + 46: at + 46 + name].decode("utf-8", "replace")] = place
        at += 46 + name + extra + comment
    return found


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n"


def digest_of(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. With ``refers_to`` it is a revisit, which keeps the HTTP headers but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to else http + payload
    return b"WARC/1.1\r\n" + _headers({
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _parse_headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> dict:
    """The fields of a record. A response whose payload does not match its digest raises ValueError."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _parse_headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "revisit"
    if not revisit and digest_of(payload) != digest:
        raise ValueError(f"{warc['WARC-Record-ID']}: the payload does not match its digest")
    return {
        "record_id": warc["WARC-Record-ID"].strip("<>"), "record_type": warc["WARC-Type"], "url": warc.get("WARC-Target-URI"),
        "refers_to": warc["WARC-Refers-To"].strip("<>") if revisit else None, "payload_digest": digest,
        "payload_bytes": int(_parse_headers(http)["Content-Length"]) if revisit else len(payload), "payload": None if revisit else payload,
    }


def write_package(out, records: Iterator[tuple[str, bytes]], limit: int = PACKAGE_BYTES) -> int:
    """Write (record id, record) pairs to the stream ``out`` until they run out or fill ``limit`` bytes; returns their number."""
    index, offset = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for record_id, record in records:
                packed = gzip.compress(record, 4, mtime=0)
                archive.write(packed)
                index.append(f"{record_id} {json.dumps({'offset': offset, 'length': len(packed)})}\n")
                offset += len(packed)
                if offset >= limit:
                    break
        package.writestr(INDEX, "".join(sorted(index)))
    return len(index)


def read_package(read_at, size: int) -> Iterator[dict]:
    """Every record that the index of a package lists, in the order of their offsets, read by range."""
    members = stored_members(read_at, size)
    start, index = members[ARCHIVE].offset, members[INDEX]
    entries = [json.loads(line.partition(b" ")[2]) for line in io.BytesIO(read_at(index.size, index.offset))]
    spans = sorted((e["offset"], e["offset"] + e["length"]) for e in entries)
    held, begin = b"", 0
    for a, b in spans:
        if b > begin + len(held):
            held, begin = read_at(min(max(b - a, READ_BYTES), members[ARCHIVE].size - a), start + a), a
        yield parse_record(gzip.decompress(held[a - begin: b - begin]))


def write_archives(records: DataFrame, folder: str, date: str, limit: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``records`` (record_id, url, payload, refers_to) as packages in ``folder``; one row (path, records) for each.

    A package that holds ``limit`` bytes is full, and the task's next record starts another.
    """

    def rows(batches):
        store, base = open_folder(folder)
        pending = (
            (r["record_id"], warc_record(r["record_id"], r["url"], r["payload"], r["refers_to"], date))
            for batch in batches for r in (row for a in range(0, batch.num_rows, 256) for row in batch.slice(a, 256).to_pylist())
        )
        task = TaskContext.get().partitionId()
        # A full package leaves the rest in ``pending``: chain() does not close it, as a generator around it would.
        for number, first in enumerate(pending):
            path, count = f"{base}/part-{task:06d}-{number:04d}.wacz", []
            publish_file(store, path, lambda out: count.append(write_package(out, chain([first], pending), limit)))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array(count, pa.int64())], ["path", "records"])

    columns = records.select("record_id", "url", "payload", "refers_to")
    return stored(columns.mapInArrow(rows, "path string, records long"), "packages")


FIELDS = {"record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
          "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of the ``packages`` (path) in ``folder``; a revisit has no payload of its own."""

    def rows(batches):
        store, _ = open_folder(folder)

        def table(found):
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], t) for c, t in FIELDS.items()], list(FIELDS))

        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_file(path) as file:
                found, size = [], 0
                for record in read_package(file.read_at, file.size()):
                    found.append(record)
                    size += record["payload_bytes"]
                    if size > READ_BYTES:
                        yield table(found)
                        found, size = [], 0
                yield table(found)

    schema = ", ".join(f"{c} {'binary' if c == 'payload' else 'long' if c == 'payload_bytes' else 'string'}" for c in FIELDS)
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(rows, schema)


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as archive records.

    Of pages with equal html the one with the largest page_id is the response, and the others refer to
    it. A NULL html is an empty payload. Pages without a page_id refer to a page that has one, if any.
    """
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))
    hashed = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("_sha", F.sha1("payload"))
    originals = stored(
        hashed.groupBy("_sha").agg(F.max("page_id").alias("_original"), F.count(F.lit(1)).alias("_pages"))
        .filter("_pages > 1 and _original is not null").drop("_pages"), "repeated-payloads")
    original = F.when(F.col("_original").isNotNull() & ~F.col("_original").eqNullSafe(F.col("page_id")), name(F.col("_original")))
    return hashed.join(originals, "_sha", "left").select(name(F.col("page_id")).alias("record_id"), "url", "payload", original.alias("refers_to"))


def archive_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to packages in the shared folder and read every record back."""
    folder = fresh_dir(pages.sparkSession, "web-archive")
    return read_archives(write_archives(page_records(pages), folder, date), folder)
