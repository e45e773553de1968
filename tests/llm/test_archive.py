"""Archives: an exact round trip through written packages, and the ZIP reader on packages of every form."""

import base64
import hashlib
import io
import zipfile

import pytest

from tidewater.llm import archive


def reader(data: bytes):
    return lambda count, offset: data[offset: offset + count]


def test_pages_come_back_whole(spark):
    texts = ["<p>a</p>", "<p>a</p>", None, "", "é" * 70_000, "<p>a</p>", "x\r\n\r\ny", "lone"]
    rows = [(i, None if i == 4 else f"http://h.example/ü {i}\n", t, "x") for i, t in enumerate(texts)] + [(None, "u", "lone", None)]
    got = archive.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string, payload string")).collect()
    assert len(got) == len(rows)
    by_id = {r.record_id.removeprefix("urn:page:"): r for r in got}
    for page_id, _, html, _ in rows:
        r, data = by_id["" if page_id is None else str(page_id)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.payload is None if r.record_type == "revisit" else r.payload == data
    assert {k: r.refers_to for k, r in by_id.items() if r.record_type == "revisit"} == {
        "0": "urn:page:5", "1": "urn:page:5", "2": "urn:page:3", "": "urn:page:7"}


def test_full_packages_are_followed_by_others(spark, tmp_path):
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "concat('page ', id) as html").coalesce(1)
    packages = archive.write_archives(archive.page_records(pages), str(tmp_path), "2026-01-01T00:00:00Z", limit=1000)
    written = packages.collect()
    assert len(written) > 5 and sum(r.records for r in written) == 40
    got = archive.read_archives(packages, str(tmp_path)).collect()
    assert sorted(bytes(r.payload) for r in got) == sorted(b"page %d" % i for i in range(40))


def test_no_pages(spark):
    assert archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize("comment", [b"", b"PK\5\6 in a comment"])
def test_members_of_a_plain_package(comment):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("a/é.txt", b"stored")
        package.writestr("packed", b"z" * 100, zipfile.ZIP_DEFLATED)
        package.comment = comment
    data = out.getvalue()
    members = archive.stored_members(reader(data), len(data))
    assert {n: data[m.offset: m.offset + m.size] for n, m in members.items()} == {"a/é.txt": b"stored"}


def test_zip64_directory_and_extra_fields(monkeypatch):
    """More members than the plain end record can count, and offsets beyond a lowered limit."""
    out = io.BytesIO()
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1000)
    with zipfile.ZipFile(out, "w") as package:
        for i in range(66_000):
            package.writestr(f"{i}", b"%d" % i)
    data = out.getvalue()
    members = archive.stored_members(reader(data), len(data))
    assert len(members) == 66_000
    assert all(data[members[f"{i}"].offset:][: members[f"{i}"].size] == b"%d" % i for i in (0, 7, 65_999))


def test_damaged_input_raises():
    with pytest.raises(ValueError):
        archive.stored_members(reader(b"no package"), 10)
    record = archive.warc_record("urn:page:1", None, b"text", None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        archive.parse_record(record.replace(b"text\r\n", b"tExt\r\n"))
